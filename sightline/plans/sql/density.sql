WITH v AS (SELECT Miles::DOUBLE AS x FROM fitness_survey WHERE Miles IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s),
g AS (SELECT i::INTEGER AS grid_index, lo + i * (hi - lo) / 199.0 AS gx, n, h FROM p, range(200) t(i))
SELECT grid_index, gx AS x, sum(exp(-pow(gx - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY grid_index, gx, n, h
