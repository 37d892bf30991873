WITH p AS (SELECT * FROM person_poses WHERE keypoints IS NOT NULL AND len(keypoints) >= 51),
e AS (SELECT * FROM (VALUES (0, 1), (0, 2), (1, 3), (2, 4), (0, 5), (0, 6), (5, 7), (7, 9), (6, 8), (8, 10),
                            (5, 6), (5, 11), (6, 12), (11, 12), (11, 13), (13, 15), (12, 14), (14, 16)) v(a, b))
SELECT frame_id, person, CAST(a AS INTEGER) AS kp_a, CAST(b AS INTEGER) AS kp_b,
       CAST(keypoints[3 * a + 1] AS DOUBLE) AS ya, CAST(keypoints[3 * a + 2] AS DOUBLE) AS xa,
       CAST(keypoints[3 * b + 1] AS DOUBLE) AS yb, CAST(keypoints[3 * b + 2] AS DOUBLE) AS xb
FROM p, e
WHERE keypoints[3 * a + 3] > 0.5 AND keypoints[3 * b + 3] > 0.5
