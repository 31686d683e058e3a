-- uses: history, checked_records, price_lookup
WITH added AS (SELECT * EXCLUDE (record_id, batch_id, errors) FROM checked_records WHERE len(errors) = 0)
SELECT
    observation_date, gcp_project,
    max(total_bytes / 2 ^ 30) AS gibibytes,
    max(total_bytes / 2 ^ 30 * usd_per_gibibyte_per_month) AS monthly_cost_usd,
    region, storage_class,
    coalesce(observation_date IN (SELECT observation_date FROM added), false) AS refreshed
FROM (SELECT * FROM history UNION ALL SELECT * FROM added)
LEFT JOIN price_lookup USING (region, storage_class)
GROUP BY observation_date, gcp_project, region, storage_class
