-- uses: checked_records, history
SELECT * EXCLUDE (copy)
FROM (
    SELECT
        observed_at, region, gcp_project, bucket_name, storage_class, abs(total_bytes) AS total_bytes,
        observation_date,
        row_number() OVER (
            PARTITION BY batch_id, observed_at, region, gcp_project, bucket_name, storage_class, total_bytes
        ) AS copy
    FROM checked_records
    WHERE len(errors) = 0
    EXCEPT
    SELECT
        *,
        row_number() OVER (PARTITION BY observed_at, region, gcp_project, bucket_name, storage_class, total_bytes)
    FROM history
)
