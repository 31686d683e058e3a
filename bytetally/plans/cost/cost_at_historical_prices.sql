-- uses: daily_usage, price_history_intervals
SELECT
    usage.*,
    usd_per_gibibyte_per_month,
    valid_from AS price_valid_from,
    gibibytes * usd_per_gibibyte_per_month AS monthly_cost_usd
FROM daily_usage AS usage
LEFT JOIN price_history_intervals AS period
    ON period.region = usage.region AND period.storage_class = usage.storage_class
    AND valid_from <= observation_date AND observation_date < coalesce(valid_to, 'infinity')
