-- uses: stream_clean_readings, decoded_points
SELECT * EXCLUDE (first_received_at), total_bytes / nullif(object_count, 0) AS mean_object_bytes
FROM stream_clean_readings
LEFT JOIN (
    SELECT gcp_project, bucket_name, region, storage_class, storage_type, observed_at, max(object_count) AS object_count
    FROM decoded_points
    WHERE metric_type = 'storage.example/storage/v2/total_count' AND has_time AND object_count >= 0
    GROUP BY ALL
) USING (gcp_project, bucket_name, region, storage_class, storage_type, observed_at)
