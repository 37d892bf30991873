SELECT frame_id, CAST(count(*) AS INTEGER) AS n_detections,
       list(class_name ORDER BY pos) AS class_names, list(confidence ORDER BY pos) AS confidences,
       list(class_id ORDER BY pos) AS class_ids,
       list(concat_ws(',', x_min, y_min, x_max, y_max) ORDER BY pos) AS boxes,
       arg_min(class_name, pos) AS first_class, arg_min(confidence, pos) AS first_confidence,
       string_agg(class_name || '(' || printf('%.2f', confidence) || ')', ', ' ORDER BY pos) AS caption
FROM detected GROUP BY frame_id
