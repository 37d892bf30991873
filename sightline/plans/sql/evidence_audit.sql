WITH events AS (
  SELECT DISTINCT dispositivo, tipoinfraccion, imagen, ubicacion, zonainteres, fechahora,
         replace(imagen, '\', '/') AS path,
         regexp_extract(replace(imagen, '\', '/'), '([^/]*)$', 1) AS name
  FROM violation_log
), named AS (
  SELECT *, regexp_extract(name, '^(.+)_infraccion_\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.jpg$', 1) AS kind,
         try_strptime(regexp_extract(name, '^.+_infraccion_(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.jpg$', 1),
                      '%Y-%m-%d_%H-%M-%S') AS image_time,
         coalesce(try_strptime(trim(fechahora), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(fechahora), '%m/%d/%Y %H:%M')) AS event_time,
         path IS NOT NULL AND count(*) OVER (PARTITION BY dispositivo, path) > 1 AS shared_image
  FROM events
), flagged AS (
  SELECT dispositivo, tipoinfraccion, imagen, ubicacion, zonainteres, fechahora, image_time IS NULL AS bad_name,
         image_time IS NOT NULL AND lower(trim(kind)) IS DISTINCT FROM lower(trim(tipoinfraccion)) AS wrong_kind,
         image_time IS NOT NULL
           AND date_trunc('minute', image_time) IS DISTINCT FROM date_trunc('minute', event_time) AS wrong_time,
         shared_image
  FROM named
)
SELECT * FROM flagged WHERE bad_name OR wrong_kind OR wrong_time OR shared_image
