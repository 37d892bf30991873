WITH n AS (SELECT count(*) AS n_rows FROM fitness_survey)
SELECT c.column_name AS "column", c.data_type, c.non_null, n.n_rows, CAST(9 AS INTEGER) AS n_columns
FROM (
    SELECT 'Product' AS column_name, 'string' AS data_type, count(Product) AS non_null FROM fitness_survey
    UNION ALL SELECT 'Age', 'int', count(Age) FROM fitness_survey
    UNION ALL SELECT 'Gender', 'string', count(Gender) FROM fitness_survey
    UNION ALL SELECT 'Education', 'int', count(Education) FROM fitness_survey
    UNION ALL SELECT 'MaritalStatus', 'string', count(MaritalStatus) FROM fitness_survey
    UNION ALL SELECT 'Usage', 'int', count(Usage) FROM fitness_survey
    UNION ALL SELECT 'Fitness', 'int', count(Fitness) FROM fitness_survey
    UNION ALL SELECT 'Income', 'int', count(Income) FROM fitness_survey
    UNION ALL SELECT 'Miles', 'int', count(Miles) FROM fitness_survey
) c, n
