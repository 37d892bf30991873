SELECT source_id,
       CASE WHEN contains(source_id, '\') THEN split_part(source_id, '\', -1)
            ELSE split_part(source_id, '/', -1) END AS basename
FROM (SELECT DISTINCT source_id FROM staged_detections)
