SELECT Product, Gender, MaritalStatus, count(*) AS n, avg(Miles) AS mean,
       CASE WHEN count(*) >= 2 THEN avg(Miles) - 1.96 * stddev_samp(Miles) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) >= 2 THEN avg(Miles) + 1.96 * stddev_samp(Miles) / sqrt(count(*)) END AS ci_high
FROM fitness_survey
WHERE Product IS NOT NULL AND Gender IS NOT NULL AND MaritalStatus IS NOT NULL AND Miles IS NOT NULL
GROUP BY Product, Gender, MaritalStatus
