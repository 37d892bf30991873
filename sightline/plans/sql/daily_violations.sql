WITH d AS (SELECT DISTINCT * FROM violation_log)
SELECT dispositivo, lower(trim(tipoinfraccion)) AS kind,
       CAST(coalesce(try_strptime(trim(fechahora), '%Y-%m-%d %H:%M:%S'),
                     try_strptime(trim(fechahora), '%m/%d/%Y %H:%M')) AS DATE) AS event_date,
       count(*) AS events
FROM d GROUP BY ALL
