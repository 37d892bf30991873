WITH long AS (
    UNPIVOT (SELECT CAST(Age AS DOUBLE) AS Age, CAST(Education AS DOUBLE) AS Education,
                    CAST(Usage AS DOUBLE) AS Usage, CAST(Fitness AS DOUBLE) AS Fitness,
                    CAST(Income AS DOUBLE) AS Income, CAST(Miles AS DOUBLE) AS Miles FROM fitness_survey)
    ON Age, Education, Usage, Fitness, Income, Miles INTO NAME "column" VALUE value
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY "column"
