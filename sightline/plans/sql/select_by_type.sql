SELECT Age, Education, Usage, Fitness, Income, Miles FROM fitness_survey
