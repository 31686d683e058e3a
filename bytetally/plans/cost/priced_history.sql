-- Every snapshot with its newest price and monthly rate.
-- uses: history, price_lookup
SELECT *, total_bytes / 2 ^ 30 AS gibibytes, gibibytes * usd_per_gibibyte_per_month AS monthly_cost_usd
FROM history LEFT JOIN price_lookup USING (region, storage_class)
