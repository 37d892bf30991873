WITH b AS (
    SELECT d.*, least(greatest(x_min, 0), frame_width - 1) AS bx1,
           least(greatest(y_min, 0), frame_height - 1) AS by1,
           c.color_b AS cb, c.color_g AS cg, c.color_r AS cr
    FROM detected d LEFT JOIN object_classes c USING (class_id)
)
SELECT frame_id, pos, printf('%s %.2f', class_name, confidence) AS caption,
       bx1, by1, greatest(bx1 + 1, least(x_max, frame_width)) AS bx2,
       greatest(by1 + 1, least(y_max, frame_height)) AS by2,
       CAST(CASE WHEN cb IS NULL OR cg IS NULL OR cr IS NULL THEN 255 ELSE cb END AS INTEGER) AS color_b,
       CAST(CASE WHEN cb IS NULL OR cg IS NULL OR cr IS NULL THEN 0 ELSE cg END AS INTEGER) AS color_g,
       CAST(CASE WHEN cb IS NULL OR cg IS NULL OR cr IS NULL THEN 255 ELSE cr END AS INTEGER) AS color_r
FROM b
