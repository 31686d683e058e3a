-- uses: stream_clean_readings
WITH runs AS (
    SELECT gcp_project, scheduled_at AT TIME ZONE 'UTC' AS scheduled_at, min(started_at AT TIME ZONE 'UTC') AS polled_at
    FROM collector_attempts
    WHERE exit_code = 0
    GROUP BY ALL
),
series AS (
    SELECT
        runs.*, bucket_name, region, storage_class, storage_type,
        count(*) AS readings,
        count(*) FILTER (first_received_at > polled_at) AS late,
        arg_max(first_received_at > polled_at, observed_at) AS newest_is_late
    FROM runs JOIN stream_clean_readings USING (gcp_project)
    WHERE observed_at > polled_at - INTERVAL 24 HOURS AND observed_at <= polled_at
    GROUP BY ALL
)
SELECT
    gcp_project, scheduled_at, polled_at,
    count(*) AS series_count,
    sum(late)::BIGINT AS late_readings,
    count(*) FILTER (late = readings) AS missed_series,
    count(*) FILTER (newest_is_late AND late < readings) AS stale_series
FROM series
GROUP BY ALL
