-- uses: stream_clean_readings, price_lookup
SELECT
    gcp_project,
    count(*) AS series_count,
    count(*) - count(usd_per_gibibyte_per_month) AS unpriced_series,
    sum(total_bytes / 2 ^ 30) AS gibibytes,
    sum(total_bytes / 2 ^ 30 * usd_per_gibibyte_per_month) AS monthly_cost_usd,
    max(observed_at) AS newest_observed_at
FROM (
    SELECT * FROM stream_clean_readings
    QUALIFY observed_at = max(observed_at) OVER (
        PARTITION BY gcp_project, bucket_name, region, storage_class, storage_type
    )
)
LEFT JOIN price_lookup USING (region, storage_class)
GROUP BY ALL
