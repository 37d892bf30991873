WITH long AS (
    UNPIVOT (SELECT Product, CAST(Age AS DOUBLE) AS Age, CAST(Income AS DOUBLE) AS Income,
                    CAST(Miles AS DOUBLE) AS Miles FROM fitness_survey)
    ON Age, Income, Miles INTO NAME "column" VALUE value
), q AS (
    SELECT Product, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, avg(value) AS mean
    FROM long WHERE value IS NOT NULL GROUP BY Product, "column"
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT f.Product, f."column", q1, median, q3, iqr, lower_fence, upper_fence,
       min(value) FILTER (WHERE value >= lower_fence) AS whisker_low,
       max(value) FILTER (WHERE value <= upper_fence) AS whisker_high,
       mean, count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outliers
FROM f JOIN long l ON l.Product IS NOT DISTINCT FROM f.Product AND l."column" = f."column"
WHERE l.value IS NOT NULL
GROUP BY f.Product, f."column", q1, median, q3, iqr, lower_fence, upper_fence, mean
