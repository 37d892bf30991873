SELECT * FROM sent_ledger
UNION ALL
SELECT DISTINCT * FROM violation_log l
WHERE NOT EXISTS (
    SELECT 1 FROM sent_ledger s
    WHERE s.dispositivo IS NOT DISTINCT FROM l.dispositivo
      AND s.tipoinfraccion IS NOT DISTINCT FROM l.tipoinfraccion
      AND s.imagen IS NOT DISTINCT FROM l.imagen
      AND s.ubicacion IS NOT DISTINCT FROM l.ubicacion
      AND s.zonainteres IS NOT DISTINCT FROM l.zonainteres
      AND s.fechahora IS NOT DISTINCT FROM l.fechahora)
