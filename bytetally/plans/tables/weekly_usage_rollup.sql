-- uses: daily_usage
SELECT
    CAST(date_trunc('week', observation_date) AS DATE) AS week_start,
    gcp_project, bucket_name, region, storage_class,
    count(*)::INTEGER AS observed_days,
    arg_min(gibibytes, observation_date) AS first_gib, arg_max(gibibytes, observation_date) AS last_gib,
    min(gibibytes) AS min_gib, max(gibibytes) AS max_gib, avg(gibibytes) AS avg_gib
FROM daily_usage
GROUP BY ALL
