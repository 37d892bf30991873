WITH long AS (
    UNPIVOT (SELECT Product, Gender, MaritalStatus FROM fitness_survey)
    ON Product, Gender, MaritalStatus INTO NAME "column" VALUE value
), counts AS (
    SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", value, count, count / sum(count) OVER (PARTITION BY "column") AS share FROM counts
