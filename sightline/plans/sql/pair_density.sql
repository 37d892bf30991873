WITH rows AS (SELECT Product, CAST(Age AS DOUBLE) AS a, CAST(Income AS DOUBLE) AS i FROM fitness_survey
              WHERE Age IS NOT NULL AND Income IS NOT NULL),
r AS (SELECT min(a) AS alo, max(a) AS ahi, min(i) AS ilo, max(i) AS ihi FROM rows)
SELECT Product,
       (CASE WHEN ahi = alo THEN 0 ELSE least(greatest(floor((a - alo) * 10.0 / (ahi - alo)), 0), 9) END)::INTEGER
           AS age_bin,
       (CASE WHEN ihi = ilo THEN 0 ELSE least(greatest(floor((i - ilo) * 10.0 / (ihi - ilo)), 0), 9) END)::INTEGER
           AS income_bin,
       count(*) AS count
FROM rows, r GROUP BY ALL
