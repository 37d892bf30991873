WITH long AS (
    UNPIVOT (SELECT CAST(Age AS DOUBLE) AS Age, CAST(Miles AS DOUBLE) AS Miles FROM fitness_survey)
    ON Age, Miles INTO NAME "column" VALUE value
), r AS (
    SELECT "column", min(value) AS lo, max(value) AS hi FROM long GROUP BY "column"
), binned AS (
    SELECT l."column", CASE WHEN hi = lo THEN 0
           ELSE least(greatest(floor((value - lo) * 10.0 / (hi - lo)), 0), 9) END::INTEGER AS bin
    FROM long l JOIN r USING ("column") WHERE value IS NOT NULL
), grid AS (
    SELECT "column", b::INTEGER AS bin, lo + b * (hi - lo) / 10.0 AS bin_start,
           lo + (b + 1) * (hi - lo) / 10.0 AS bin_end
    FROM r, range(10) t(b)
)
SELECT g."column", g.bin, bin_start, bin_end, count(binned.bin) AS count
FROM grid g LEFT JOIN binned ON binned."column" = g."column" AND binned.bin = g.bin
GROUP BY g."column", g.bin, bin_start, bin_end
