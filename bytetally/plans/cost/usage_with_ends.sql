-- Daily usage, and a size of 0 on the day that shows a holding to be gone for good.
-- uses: daily_usage
SELECT *, false AS is_end FROM daily_usage
UNION ALL
SELECT min(observation_date), gcp_project, bucket_name, region, storage_class, 0, true
FROM (
    SELECT gcp_project, bucket_name, region, storage_class, max(observation_date) AS last_day
    FROM daily_usage
    GROUP BY ALL
)
JOIN (SELECT DISTINCT gcp_project, observation_date FROM daily_usage) USING (gcp_project)
WHERE observation_date > last_day AND last_day + 3 < (SELECT max(observation_date) FROM daily_usage)
GROUP BY gcp_project, bucket_name, region, storage_class
