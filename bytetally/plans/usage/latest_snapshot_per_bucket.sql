-- uses: history
SELECT gcp_project, bucket_name, storage_class, region, total_bytes / 2 ^ 30 AS total_gb, observed_at
FROM history
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY gcp_project, bucket_name)
