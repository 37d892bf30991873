SELECT Product, Gender, count(*) AS count FROM fitness_survey
WHERE Product IS NOT NULL AND Gender IS NOT NULL GROUP BY Product, Gender
