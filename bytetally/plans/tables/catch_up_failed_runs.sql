-- uses: run_retry_outcomes, stream_clean_readings
SELECT
    scheduled_at, gcp_project, bucket_name, region, storage_class, storage_type,
    max(observed_at) AS observed_at, arg_max(total_bytes, observed_at) AS total_bytes
FROM run_retry_outcomes JOIN stream_clean_readings USING (gcp_project)
WHERE outcome = 'failed' AND observed_at > scheduled_at - INTERVAL 24 HOURS AND observed_at <= scheduled_at
GROUP BY ALL
