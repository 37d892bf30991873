SELECT 'Product' AS "column", count(DISTINCT Product) AS "distinct" FROM fitness_survey
UNION ALL SELECT 'Age', count(DISTINCT Age) FROM fitness_survey
UNION ALL SELECT 'Gender', count(DISTINCT Gender) FROM fitness_survey
UNION ALL SELECT 'Education', count(DISTINCT Education) FROM fitness_survey
UNION ALL SELECT 'MaritalStatus', count(DISTINCT MaritalStatus) FROM fitness_survey
UNION ALL SELECT 'Usage', count(DISTINCT Usage) FROM fitness_survey
UNION ALL SELECT 'Fitness', count(DISTINCT Fitness) FROM fitness_survey
UNION ALL SELECT 'Income', count(DISTINCT Income) FROM fitness_survey
UNION ALL SELECT 'Miles', count(DISTINCT Miles) FROM fitness_survey
