-- uses: daily_usage, price_candidates, price_lookup
WITH usage AS (
    SELECT observation_date, gcp_project, region, storage_class, sum(gibibytes) AS gibibytes
    FROM daily_usage
    GROUP BY ALL
),
bands AS (
    SELECT
        region, storage_class, tiers, tier.usd_amount AS usd, tier.start_usage_amount AS low,
        lead(tier.start_usage_amount) OVER (
            PARTITION BY region, storage_class, tiers ORDER BY tier.start_usage_amount, position
        ) AS high
    FROM (
        SELECT *, unnest(tiers) AS tier, generate_subscripts(tiers, 1) AS position
        FROM (SELECT DISTINCT region, storage_class, tiers FROM price_candidates WHERE is_newest)
    )
    WHERE tier.usd_amount IS NOT NULL AND tier.start_usage_amount IS NOT NULL
),
charges AS (
    SELECT usage.*, tiers, sum(usd * greatest(least(gibibytes, high) - low, 0)) AS charge
    FROM usage LEFT JOIN bands USING (region, storage_class)
    GROUP BY ALL
)
SELECT
    observation_date, gcp_project, region, storage_class, gibibytes,
    max(charge) AS tiered_cost_usd,
    max(gibibytes * usd_per_gibibyte_per_month) AS first_tier_cost_usd
FROM charges LEFT JOIN price_lookup USING (region, storage_class)
GROUP BY ALL
