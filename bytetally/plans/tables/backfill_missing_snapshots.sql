-- uses: decoded_points, history, blank_text
WITH replayed AS (
    SELECT
        observed_at, region, gcp_project, bucket_name, storage_class, total_bytes,
        CAST(observed_at AS DATE) AS observation_date, run_at
    FROM (SELECT *, CAST(observed_at AS DATE) + to_hours(unnest([2, 26])) AS run_at FROM decoded_points)
    WHERE metric_type = 'storage.example/storage/v2/total_bytes' AND has_time
        AND end_nanos > epoch_ns(run_at - INTERVAL 24 HOURS) AND end_nanos <= epoch_ns(run_at)
    QUALIFY row_number() OVER (
        PARTITION BY run_at, metric_labels, resource_labels ORDER BY end_nanos DESC, total_bytes DESC
    ) = 1
)
SELECT * EXCLUDE (blank)
FROM (SELECT *, (SELECT blank FROM blank_text) AS blank FROM replayed)
ANTI JOIN history USING (gcp_project, bucket_name, region, storage_class, observation_date)
WHERE NOT (
    total_bytes < 0 OR regexp_matches(region, blank) OR regexp_matches(gcp_project, blank)
    OR regexp_matches(bucket_name, blank) OR regexp_matches(storage_class, blank)
)
