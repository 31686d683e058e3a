-- uses: cost_at_historical_prices
WITH today AS (
    SELECT * RENAME (usd_per_gibibyte_per_month AS usd)
    FROM cost_at_historical_prices
    WHERE usd_per_gibibyte_per_month IS NOT NULL
),
yesterday AS (SELECT * REPLACE (observation_date + 1 AS observation_date) FROM today)
SELECT
    gcp_project, observation_date,
    sum(today.monthly_cost_usd) AS monthly_cost_usd,
    coalesce(sum((today.gibibytes - yesterday.gibibytes) * yesterday.usd), 0) AS volume_effect_usd,
    coalesce(sum(today.gibibytes * (today.usd - yesterday.usd)), 0) AS price_effect_usd,
    coalesce(sum(today.monthly_cost_usd) FILTER (yesterday.usd IS NULL), 0) AS entered_usd,
    coalesce(sum(yesterday.monthly_cost_usd) FILTER (today.usd IS NULL), 0) AS left_usd
FROM today FULL JOIN yesterday USING (observation_date, gcp_project, bucket_name, region, storage_class)
GROUP BY ALL
HAVING count(today.usd) > 0 AND count(yesterday.usd) > 0
