-- Warehouse rows from staged detections: NaN to null, four row rules, first arrival per
-- object key, then normalisation, run date at midnight, flags and 10-second bucket.
WITH typed AS (
    SELECT staging_file, row_in_file, detection_id, source_type, source_id, frame_number,
           class_id, class_name,
           CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence,
           x_min, y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height,
           CASE WHEN isnan(bbox_area_ratio) THEN NULL ELSE bbox_area_ratio END AS bbox_area_ratio,
           center_x, center_y,
           CASE WHEN isnan(center_x_norm) THEN NULL ELSE center_x_norm END AS center_x_norm,
           CASE WHEN isnan(center_y_norm) THEN NULL ELSE center_y_norm END AS center_y_norm,
           position_region, dominant_color_name, dom_r, dom_g, dom_b,
           CASE WHEN isnan(timestamp_sec) THEN NULL ELSE timestamp_sec END AS timestamp_sec,
           ingestion_date
    FROM staged_detections
), kept AS (
    SELECT * FROM typed
    WHERE detection_id IS NOT NULL AND x_min IS NOT NULL AND y_min IS NOT NULL
      AND x_max IS NOT NULL AND y_max IS NOT NULL
      AND x_min < x_max AND y_min < y_max
      AND (confidence IS NULL OR (confidence >= 0 AND confidence <= 1))
      AND confidence >= 0.5
    QUALIFY row_number() OVER (
        PARTITION BY source_type, source_id, frame_number, class_id, x_min, y_min, x_max, y_max
        ORDER BY staging_file, row_in_file) = 1
), shaped AS (
    SELECT lower(detection_id) AS detection_id, source_type, source_id, frame_number, class_id,
           coalesce(class_name, 'unknown') AS class_name, confidence,
           x_min, y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height,
           round_even(bbox_area_ratio * 1000, 0) / 1000 AS bbox_area_ratio,
           center_x, center_y,
           round_even(center_x_norm * 1000, 0) / 1000 AS center_x_norm,
           round_even(center_y_norm * 1000, 0) / 1000 AS center_y_norm,
           position_region, dominant_color_name, dom_r, dom_g, dom_b,
           round_even(timestamp_sec * 1000, 0) / 1000 AS timestamp_sec,
           CAST(TRY_CAST(trim(ingestion_date) AS DATE) AS TIMESTAMP) AS ingestion_date
    FROM kept
)
SELECT *,
       CAST(CASE WHEN bbox_area_ratio > 0.3 THEN 1 ELSE 0 END AS TINYINT) AS is_large_object,
       CAST(CASE WHEN confidence >= 0.7 THEN 1 ELSE 0 END AS TINYINT) AS is_high_conf,
       CAST(CASE WHEN source_type = 'image' THEN 0 ELSE floor(timestamp_sec / 10) END AS INTEGER)
           AS time_window_10s
FROM shaped
