WITH seen AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY source_type, source_id, frame_number, timestamp_sec, ingestion_date) AS frame,
           class_name
    FROM warehouse
), single AS (
    SELECT class_name, count(*) AS n FROM seen GROUP BY class_name
), pairs AS (
    SELECT a.class_name AS class_a, b.class_name AS class_b, count(*) AS frames_both
    FROM seen a JOIN seen b ON a.frame = b.frame AND a.class_name < b.class_name GROUP BY ALL
)
SELECT class_a, class_b, frames_both, a.n AS frames_a, b.n AS frames_b,
       CAST(frames_both AS DOUBLE) * (SELECT count(DISTINCT frame) FROM seen) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.class_name = class_a JOIN single b ON b.class_name = class_b
