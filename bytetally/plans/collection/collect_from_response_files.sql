-- uses: polled_records, readable_pages
SELECT observed_at, region, gcp_project, bucket_name, storage_class, total_bytes, observation_date
FROM polled_records
ANTI JOIN (SELECT * FROM readable_pages WHERE parsed IS NULL) USING (poll_project, as_of)
WHERE source = 'pages'
QUALIFY count(first_error) OVER (PARTITION BY poll_project, as_of) = 0
