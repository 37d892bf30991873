WITH cols AS (SELECT unnest(['Age', 'Education', 'Usage', 'Fitness', 'Income', 'Miles']) AS c),
long AS (
    SELECT row_number() OVER () AS rid, CAST(Age AS DOUBLE) AS Age, CAST(Education AS DOUBLE) AS Education,
           CAST(Usage AS DOUBLE) AS Usage, CAST(Fitness AS DOUBLE) AS Fitness,
           CAST(Income AS DOUBLE) AS Income, CAST(Miles AS DOUBLE) AS Miles
    FROM fitness_survey
), cells AS (
    UNPIVOT long ON Age, Education, Usage, Fitness, Income, Miles INTO NAME c VALUE v
), pairs AS (
    SELECT a.c AS col_a, b.c AS col_b, a.v AS x, b.v AS y
    FROM cells a JOIN cells b USING (rid)
), s AS (
    SELECT col_a, col_b, regr_sxy(x, y) AS sxy, regr_sxx(x, y) AS sxx, regr_syy(x, y) AS syy
    FROM pairs GROUP BY col_a, col_b
)
SELECT a.c AS col_a, b.c AS col_b,
       CASE WHEN sxx * syy > 0 THEN CASE WHEN a.c = b.c THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS corr
FROM cols a CROSS JOIN cols b LEFT JOIN s ON s.col_a = a.c AND s.col_b = b.c
