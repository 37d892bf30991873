SELECT DISTINCT class_name FROM staged_detections
