SELECT dispositivo, tipoinfraccion, imagen, ubicacion, zonainteres, fechahora, count(*) AS n
FROM violation_log
GROUP BY dispositivo, tipoinfraccion, imagen, ubicacion, zonainteres, fechahora
