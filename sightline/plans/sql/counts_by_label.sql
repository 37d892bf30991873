SELECT Fitness, count(*) AS count FROM fitness_survey WHERE Fitness IS NOT NULL GROUP BY Fitness ORDER BY Fitness
