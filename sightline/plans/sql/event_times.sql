SELECT fechahora,
       coalesce(try_strptime(trim(fechahora), '%Y-%m-%d %H:%M:%S'),
                try_strptime(trim(fechahora), '%m/%d/%Y %H:%M')) AS event_time
FROM (SELECT DISTINCT fechahora FROM violation_log)
