WITH raw AS (SELECT DISTINCT * FROM frame_detections),
f AS (
    SELECT * FROM video_frames
    WHERE pixels IS NOT NULL AND frame_width > 0 AND frame_height > 0
      AND octet_length(pixels) = frame_width * frame_height * 3
)
SELECT r.frame_id, r.pos, f.source_type, f.source_id, f.frame_number, f.timestamp_sec, f.frame_width,
       f.frame_height, r.class_id, coalesce(c.class_name, CAST(r.class_id AS VARCHAR)) AS class_name,
       CAST(ceil(CAST(r.confidence * CAST(100 AS FLOAT) AS FLOAT)) AS DOUBLE) / 100.0 AS confidence,
       CAST(trunc(r.x1) AS INTEGER) AS x_min, CAST(trunc(r.y1) AS INTEGER) AS y_min,
       CAST(trunc(r.x2) AS INTEGER) AS x_max, CAST(trunc(r.y2) AS INTEGER) AS y_max
FROM raw r JOIN f USING (frame_id) JOIN object_classes c ON c.class_id = r.class_id
WHERE c.allowed
