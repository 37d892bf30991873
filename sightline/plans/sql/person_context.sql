SELECT p.source_type, p.source_id, p.frame_number, p.timestamp_sec, p.ingestion_date, p.class_id,
       p.x_min, p.y_min, p.x_max, p.y_max,
       coalesce(bool_or(o.class_name = 'backpack' AND o.x_min < p.x_max AND p.x_min < o.x_max
                        AND o.y_min < p.y_max AND p.y_min < o.y_max), false) AS has_backpack,
       coalesce(bool_or(o.class_name = 'cell phone' AND o.x_min < p.x_max AND p.x_min < o.x_max
                        AND o.y_min < p.y_max AND p.y_min < o.y_max), false) AS has_cellphone,
       count(o.x_min) AS nearby_objects
FROM warehouse p LEFT JOIN warehouse o
  ON p.source_type IS NOT DISTINCT FROM o.source_type AND p.source_id IS NOT DISTINCT FROM o.source_id
 AND p.frame_number IS NOT DISTINCT FROM o.frame_number AND p.timestamp_sec IS NOT DISTINCT FROM o.timestamp_sec
 AND p.ingestion_date IS NOT DISTINCT FROM o.ingestion_date
 AND (p.class_id IS DISTINCT FROM o.class_id OR p.x_min <> o.x_min OR p.y_min <> o.y_min
      OR p.x_max <> o.x_max OR p.y_max <> o.y_max)
 AND greatest(o.x_min - p.x_max, p.x_min - o.x_max, 0) <= p.x_max - p.x_min
 AND greatest(o.y_min - p.y_max, p.y_min - o.y_max, 0) <= p.y_max - p.y_min
WHERE p.class_name = 'person'
GROUP BY ALL
