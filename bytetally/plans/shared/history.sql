-- The snapshots with their time as UTC wall clock, and its day.
SELECT
    observed_at AT TIME ZONE 'UTC' AS observed_at,
    region, gcp_project, bucket_name, storage_class, total_bytes,
    CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observation_date
FROM bucket_snapshots
