WITH faces AS (SELECT * FROM face_parts WHERE label = 'face'),
kids AS (
    SELECT k.frame_id, k.pos, k.parent_pos, k.label, k.x + f.x AS x, k.y + f.y AS y, k.w, k.h, k.score
    FROM face_parts k JOIN faces f ON f.frame_id = k.frame_id AND f.pos = k.parent_pos
    WHERE k.label <> 'face'
), parts AS (
    SELECT frame_id, pos, parent_pos, label, x, y, w, h, score FROM faces
    UNION ALL SELECT * FROM kids
)
SELECT *, coalesce(score >= CASE label WHEN 'face' THEN 3.5 WHEN 'eye' THEN 1.5 WHEN 'smile' THEN 2.0 END,
                   false) AS passes
FROM parts
