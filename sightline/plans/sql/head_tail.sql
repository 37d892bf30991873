WITH h AS (SELECT * FROM video_frames ORDER BY frame_id LIMIT 5),
t AS (SELECT * FROM video_frames ORDER BY frame_id DESC LIMIT 5)
SELECT 'head' AS which, frame_id, source_id, frame_number, captured_at FROM h
UNION ALL
SELECT 'tail', frame_id, source_id, frame_number, captured_at FROM t WHERE frame_id NOT IN (SELECT frame_id FROM h)
