WITH c AS (SELECT Education, count(*) AS count FROM fitness_survey GROUP BY Education),
t AS (SELECT sum(count) AS total FROM c)
SELECT Education, count, round(100.0 * count / total, 1)::DOUBLE AS pct
FROM (SELECT * FROM c WHERE Education IS NOT NULL ORDER BY count DESC, Education LIMIT 5), t
ORDER BY Education
