WITH g AS (
    SELECT staging_file, count(*) AS rows,
           min(TRY_CAST(trim(ingestion_date) AS DATE)) AS first_run_date,
           max(TRY_CAST(trim(ingestion_date) AS DATE)) AS last_run_date,
           try_strptime(regexp_extract(staging_file, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') AS written_at
    FROM staged_detections GROUP BY staging_file
)
SELECT staging_file, written_at, rows, first_run_date, last_run_date,
       CAST(date_diff('day', last_run_date, CAST(written_at AS DATE)) AS INTEGER) AS lag_days
FROM g
