-- Daily usage as GiB-months, and their cost at the newest prices.
-- uses: daily_usage, price_lookup
SELECT
    *,
    CAST(date_trunc('month', observation_date) AS DATE) AS usage_month,
    gibibytes / day(last_day(observation_date)) AS gib_months,
    gibibytes * usd_per_gibibyte_per_month / day(last_day(observation_date)) AS spend_usd
FROM daily_usage LEFT JOIN price_lookup USING (region, storage_class)
