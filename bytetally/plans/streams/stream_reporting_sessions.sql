-- uses: size_deliveries
WITH marked AS (
    SELECT
        *,
        observed_at > lag(observed_at) OVER (PARTITION BY gcp_project, bucket_name ORDER BY observed_at)
            + INTERVAL 24 HOURS AS opens
    FROM size_deliveries
)
SELECT
    gcp_project, bucket_name,
    min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS point_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gcp_project, bucket_name ORDER BY observed_at) AS session
    FROM marked
)
GROUP BY gcp_project, bucket_name, session
