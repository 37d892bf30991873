SELECT replace(dispositivo, '\', '/') AS dispositivo, replace(tipoinfraccion, '\', '/') AS tipoinfraccion,
       replace(imagen, '\', '/') AS imagen, replace(ubicacion, '\', '/') AS ubicacion,
       replace(zonainteres, '\', '/') AS zonainteres, replace(fechahora, '\', '/') AS fechahora
FROM violation_log
