SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM fitness_survey)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fitness_survey)) AS duplicates
FROM fitness_survey
