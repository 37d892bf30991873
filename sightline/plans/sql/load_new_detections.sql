-- Loading files one at a time with an id probe before each append keeps, for every frame id,
-- the rows of the first file (by name) whose cleaned rows carry it.
WITH per_file AS (
    SELECT *, min(staging_file) OVER (PARTITION BY detection_id) AS first_file FROM warehouse_by_file
)
SELECT * EXCLUDE (staging_file, first_file) FROM per_file WHERE staging_file = first_file
