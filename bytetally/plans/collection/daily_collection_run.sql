-- uses: poll_run_summary, polled_records
WITH chosen AS (
    SELECT * FROM poll_run_summary QUALIFY as_of = max(as_of) OVER (PARTITION BY poll_project)
),
stored AS (
    SELECT gcp_project FROM bucket_snapshots
    UNION ALL
    SELECT record.gcp_project
    FROM polled_records AS record
    JOIN chosen ON chosen.poll_project = record.poll_project AND chosen.as_of = record.as_of AT TIME ZONE 'UTC'
    WHERE record.source = 'table' AND chosen.invalid_count = 0
)
SELECT
    poll_project, as_of,
    CASE WHEN invalid_count > 0 THEN 'failed' WHEN record_count = 0 THEN 'empty' ELSE 'written' END AS outcome,
    (invalid_count > 0)::INTEGER AS exit_code,
    inserted_count AS rows_appended,
    (SELECT count(*) FROM stored WHERE gcp_project = poll_project) AS rows_in_table
FROM chosen
