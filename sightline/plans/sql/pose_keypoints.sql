WITH p AS (SELECT * FROM person_poses WHERE keypoints IS NOT NULL AND len(keypoints) >= 51),
k AS (SELECT frame_id, person, CAST(k AS INTEGER) AS keypoint,
             CAST(keypoints[3 * k + 1] AS DOUBLE) AS y, CAST(keypoints[3 * k + 2] AS DOUBLE) AS x,
             CAST(keypoints[3 * k + 3] AS DOUBLE) AS score
      FROM p, range(17) t(k))
SELECT * FROM k WHERE score > 0.5
