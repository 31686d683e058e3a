-- uses: history, collect_snapshots, price_lookup
SELECT
    observation_date, gcp_project, bucket_name,
    max(total_bytes / 2 ^ 30) AS gibibytes,
    max(total_bytes / 2 ^ 30 * usd_per_gibibyte_per_month) AS monthly_cost_usd,
    region, storage_class
FROM (SELECT * FROM history UNION ALL SELECT * FROM collect_snapshots)
LEFT JOIN price_lookup USING (region, storage_class)
GROUP BY ALL
