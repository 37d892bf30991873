WITH long AS (
    UNPIVOT (SELECT CAST(Age AS DOUBLE) AS Age, CAST(Education AS DOUBLE) AS Education,
                    CAST(Usage AS DOUBLE) AS Usage, CAST(Fitness AS DOUBLE) AS Fitness,
                    CAST(Income AS DOUBLE) AS Income, CAST(Miles AS DOUBLE) AS Miles FROM fitness_survey)
    ON Age, Education, Usage, Fitness, Income, Miles INTO NAME "column" VALUE value
)
SELECT "column", count(value) AS n,
       CASE WHEN count(value) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skew
FROM long GROUP BY "column"
