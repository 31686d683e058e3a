-- uses: usage_with_ends, price_history_intervals
WITH last_known AS (
    SELECT
        usage_with_ends.*,
        later.valid_from AS changed_at,
        CAST(later.valid_from - INTERVAL 1 MICROSECOND AS DATE) + 1 AS repriced_on,
        earlier.usd_per_gibibyte_per_month AS old_usd,
        later.usd_per_gibibyte_per_month AS new_usd
    FROM price_history_intervals AS earlier
    JOIN price_history_intervals AS later USING (region, storage_class)
    JOIN usage_with_ends USING (region, storage_class)
    WHERE earlier.valid_to = later.valid_from
        AND repriced_on BETWEEN observation_date AND (SELECT max(observation_date) FROM usage_with_ends)
    QUALIFY observation_date = max(observation_date) OVER (
        PARTITION BY changed_at, gcp_project, bucket_name, region, storage_class
    )
)
SELECT
    changed_at, region, storage_class, gcp_project, old_usd, new_usd,
    count(*) AS bucket_count,
    sum(gibibytes) AS gibibytes,
    sum(gibibytes * (new_usd - old_usd)) AS monthly_effect_usd,
    CAST(max(repriced_on - observation_date) AS INTEGER) AS size_age_days
FROM last_known
WHERE NOT is_end
GROUP BY ALL
