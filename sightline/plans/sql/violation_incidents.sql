WITH timed AS (
    SELECT dispositivo, lower(trim(tipoinfraccion)) AS kind,
           coalesce(try_strptime(trim(fechahora), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(fechahora), '%m/%d/%Y %H:%M')) AS t
    FROM (SELECT DISTINCT * FROM violation_log)
), gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY dispositivo ORDER BY t) AS gap FROM timed WHERE t IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY dispositivo ORDER BY t ROWS UNBOUNDED PRECEDING) AS incident
    FROM gaps
)
SELECT dispositivo, min(t) AS first_time, max(t) AS last_time, count(*) AS events,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
FROM numbered GROUP BY dispositivo, incident
