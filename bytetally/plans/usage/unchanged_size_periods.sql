-- uses: daily_usage
SELECT
    gcp_project, bucket_name, region, storage_class,
    min(observation_date) AS start_date, max(observation_date) AS end_date,
    count(*)::INTEGER AS observed_days, gibibytes, bool_or(is_last) AS is_current
FROM (
    SELECT
        *,
        observation_date = max(observation_date) OVER holding AS is_last,
        row_number() OVER (holding ORDER BY observation_date) - row_number() OVER (
            PARTITION BY gcp_project, bucket_name, region, storage_class, gibibytes ORDER BY observation_date
        ) AS island
    FROM daily_usage
    WINDOW holding AS (PARTITION BY gcp_project, bucket_name, region, storage_class)
)
GROUP BY gcp_project, bucket_name, region, storage_class, gibibytes, island
HAVING count(*) >= 14
