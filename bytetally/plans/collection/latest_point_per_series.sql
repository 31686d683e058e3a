-- uses: decoded_points
SELECT observed_at, region, gcp_project, bucket_name, storage_class, total_bytes
FROM decoded_points
WHERE metric_type = 'storage.example/storage/v2/total_bytes'
QUALIFY row_number() OVER (PARTITION BY metric_labels, resource_labels ORDER BY end_nanos DESC, total_bytes DESC) = 1
