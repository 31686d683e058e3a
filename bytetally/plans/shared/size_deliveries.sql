-- The deliveries of size points that have a time and a real size.
-- uses: decoded_points
SELECT gcp_project, bucket_name, region, storage_class, storage_type, observed_at, total_bytes, received_at
FROM decoded_points
WHERE metric_type = 'storage.example/storage/v2/total_bytes'
    AND has_time AND total_bytes >= 0 AND isfinite(total_bytes)
