-- uses: history, checked_records, blank_text
WITH candidates AS (
    SELECT gcp_project, bucket_name, region, storage_class, observed_at, total_bytes, false AS is_staged
    FROM (SELECT *, (SELECT blank FROM blank_text) AS blank FROM history)
    WHERE observed_at IS NOT NULL AND NOT (
        total_bytes < 0 OR regexp_matches(region, blank) OR regexp_matches(gcp_project, blank)
        OR regexp_matches(bucket_name, blank) OR regexp_matches(storage_class, blank)
    )
    UNION ALL
    SELECT gcp_project, bucket_name, region, storage_class, observed_at, total_bytes, true
    FROM checked_records
    WHERE len(errors) = 0
)
SELECT
    gcp_project, bucket_name, region, storage_class, observed_at, abs(total_bytes) AS total_bytes,
    CASE
        WHEN bool_and(is_staged) OVER holding THEN 'inserted'
        WHEN is_staged THEN 'updated'
        ELSE 'unchanged'
    END AS merge_result
FROM candidates
WINDOW holding AS (PARTITION BY gcp_project, bucket_name, region, storage_class)
QUALIFY row_number() OVER (holding ORDER BY observed_at DESC, abs(total_bytes) DESC, is_staged) = 1
