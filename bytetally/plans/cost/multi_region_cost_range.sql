-- uses: daily_usage, price_candidates
SELECT
    observation_date, gcp_project, region, gibibytes,
    gibibytes * min(usd) AS low_cost_usd, gibibytes * max(usd) AS high_cost_usd
FROM (
    SELECT observation_date, gcp_project, region, storage_class, sum(gibibytes) AS gibibytes
    FROM daily_usage
    WHERE storage_class = 'MULTI_REGIONAL'
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM price_candidates WHERE is_newest) USING (region, storage_class)
GROUP BY observation_date, gcp_project, region, gibibytes
