-- uses: polled_records
SELECT observed_at, region, gcp_project, bucket_name, storage_class, total_bytes, observation_date
FROM polled_records
WHERE source = 'table'
QUALIFY count(first_error) OVER (PARTITION BY poll_project, as_of) = 0
