-- Null cells over all 30 staged columns; NaN in a double column counts as null.
WITH per_row AS (
    SELECT (staging_file IS NULL)::INT + (row_in_file IS NULL)::INT + (detection_id IS NULL)::INT
         + (source_type IS NULL)::INT + (source_id IS NULL)::INT + (frame_number IS NULL)::INT
         + (class_id IS NULL)::INT + (class_name IS NULL)::INT
         + (confidence IS NULL OR isnan(confidence))::INT
         + (x_min IS NULL)::INT + (y_min IS NULL)::INT + (x_max IS NULL)::INT + (y_max IS NULL)::INT
         + (width IS NULL)::INT + (height IS NULL)::INT + (area_pixels IS NULL)::INT
         + (frame_width IS NULL)::INT + (frame_height IS NULL)::INT
         + (bbox_area_ratio IS NULL OR isnan(bbox_area_ratio))::INT
         + (center_x IS NULL)::INT + (center_y IS NULL)::INT
         + (center_x_norm IS NULL OR isnan(center_x_norm))::INT
         + (center_y_norm IS NULL OR isnan(center_y_norm))::INT
         + (position_region IS NULL)::INT + (dominant_color_name IS NULL)::INT
         + (dom_r IS NULL)::INT + (dom_g IS NULL)::INT + (dom_b IS NULL)::INT
         + (timestamp_sec IS NULL OR isnan(timestamp_sec))::INT + (ingestion_date IS NULL)::INT AS n
    FROM staged_detections
)
SELECT coalesce(sum(n), 0) > 0 AS has_nulls, CAST(coalesce(sum(n), 0) AS BIGINT) AS null_cells,
       CAST(count(*) * 30 AS BIGINT) AS total_cells,
       CASE WHEN count(*) > 0 THEN 100.0 * coalesce(sum(n), 0) / (count(*) * 30) ELSE 0.0 END AS null_pct
FROM per_row
