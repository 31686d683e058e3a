-- The staged records with the messages of the rules they break.
-- uses: blank_text
SELECT
    record_id, batch_id,
    observed_at AT TIME ZONE 'UTC' AS observed_at,
    region, gcp_project, bucket_name, storage_class, total_bytes,
    CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS observation_date,
    list_filter([
        if(observed_at IS NULL, 'observedAt cannot be null', NULL),
        if(regexp_matches(coalesce(region, ''), blank), 'region cannot be null or empty', NULL),
        if(regexp_matches(coalesce(gcp_project, ''), blank), 'gcpProjectId cannot be null or empty', NULL),
        if(regexp_matches(coalesce(bucket_name, ''), blank), 'bucketName cannot be null or empty', NULL),
        if(regexp_matches(coalesce(storage_class, ''), blank), 'storageClass cannot be null or empty', NULL),
        if(total_bytes < 0, 'totalBytes cannot be negative', NULL),
        if(total_bytes IS NULL, 'totalBytes cannot be null', NULL)
    ], lambda message: message IS NOT NULL) AS errors
FROM (SELECT *, (SELECT blank FROM blank_text) AS blank FROM staged_records)
