-- Each holding's greatest real size of each day.
-- uses: history
SELECT observation_date, gcp_project, bucket_name, region, storage_class, max(total_bytes) / 2 ^ 30 AS gibibytes
FROM history
WHERE observed_at IS NOT NULL AND region IS NOT NULL AND gcp_project IS NOT NULL
    AND bucket_name IS NOT NULL AND storage_class IS NOT NULL
    AND total_bytes >= 0 AND isfinite(total_bytes)
GROUP BY ALL
