WITH long AS (
    UNPIVOT (SELECT Product, Gender, MaritalStatus FROM fitness_survey)
    ON Product, Gender, MaritalStatus INTO NAME "column" VALUE value
), counts AS (
    SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", sum(n)::BIGINT AS count, count(*) AS "unique",
       arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM counts GROUP BY "column"
