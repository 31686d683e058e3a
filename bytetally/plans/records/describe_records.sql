-- uses: checked_records
SELECT
    record_id,
    'GcsMetric[gcpProjectId=' || gcp_project || ' bucket=' || bucket_name || ', region=' || region
    || ', class=' || storage_class || ', bytes='
    || CASE
        WHEN isnan(total_bytes) THEN 'NaN'
        WHEN isinf(total_bytes) THEN 'Infinity'
        WHEN signbit(total_bytes) THEN '-0.00'
        ELSE total_bytes::VARCHAR::DECIMAL(38, 2)::VARCHAR
    END
    || ', time=' || strftime(observed_at, '%Y-%m-%dT%H:%M:%S')
    || CASE
        WHEN epoch_us(observed_at) % 1000000 = 0 THEN ''
        WHEN epoch_us(observed_at) % 1000 = 0 THEN strftime(observed_at, '.%g')
        ELSE strftime(observed_at, '.%f')
    END
    || 'Z]' AS description
FROM checked_records
WHERE len(errors) = 0
