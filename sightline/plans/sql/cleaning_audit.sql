-- Every staged row charged to the first rule it fails, a later duplicate of a kept key, or kept.
WITH typed AS (
    SELECT staging_file, row_in_file, detection_id, source_type, source_id, frame_number, class_id,
           x_min, y_min, x_max, y_max,
           CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence
    FROM staged_detections
), tagged AS (
    SELECT *, CASE
        WHEN detection_id IS NULL OR x_min IS NULL OR y_min IS NULL OR x_max IS NULL OR y_max IS NULL
            THEN 'null_key'
        WHEN NOT (x_min < x_max AND y_min < y_max) THEN 'invalid_box'
        WHEN confidence IS NOT NULL AND NOT (confidence >= 0 AND confidence <= 1) THEN 'bad_confidence'
        WHEN confidence IS NULL OR confidence < 0.5 THEN 'low_confidence'
        ELSE 'passed' END AS rule
    FROM typed
), ranked AS (
    SELECT staging_file, CASE WHEN rule <> 'passed' THEN rule
        WHEN row_number() OVER (
            PARTITION BY rule, source_type, source_id, frame_number, class_id, x_min, y_min, x_max, y_max
            ORDER BY staging_file, row_in_file) = 1 THEN 'kept'
        ELSE 'duplicate' END AS reason
    FROM tagged
)
SELECT staging_file, reason, count(*) AS rows FROM ranked GROUP BY staging_file, reason
