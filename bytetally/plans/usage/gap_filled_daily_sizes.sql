-- uses: daily_usage
SELECT
    calendar.*, gibibytes,
    (calendar.observation_date - daily_usage.observation_date)::INTEGER AS days_since_observed
FROM (
    SELECT
        * EXCLUDE (first_day, last_day),
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS observation_date
    FROM (
        SELECT
            gcp_project, bucket_name, region, storage_class,
            min(observation_date) AS first_day, max(observation_date) AS last_day
        FROM daily_usage
        GROUP BY ALL
    )
) AS calendar
ASOF JOIN daily_usage USING (gcp_project, bucket_name, region, storage_class, observation_date)
WHERE days_since_observed <= 7
