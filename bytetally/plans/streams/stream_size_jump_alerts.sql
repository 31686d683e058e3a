-- uses: stream_clean_readings
SELECT
    * EXCLUDE (first_received_at),
    lag(observed_at) OVER by_time AS previous_at,
    lag(total_bytes) OVER by_time AS previous_bytes,
    if(total_bytes > previous_bytes, 'up', 'down') AS direction
FROM stream_clean_readings
WINDOW by_time AS (PARTITION BY gcp_project, bucket_name, region, storage_class, storage_type ORDER BY observed_at)
QUALIFY abs(total_bytes - previous_bytes) >= greatest(2 ^ 30, previous_bytes / 2)
