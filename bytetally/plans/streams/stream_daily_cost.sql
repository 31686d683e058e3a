-- uses: checked_records, price_lookup
SELECT
    observation_date, gcp_project, bucket_name, region, storage_class,
    max(total_bytes / 2 ^ 30) AS gibibytes,
    max(total_bytes / 2 ^ 30 * usd_per_gibibyte_per_month) AS monthly_cost_usd,
    count(*) AS record_count
FROM checked_records LEFT JOIN price_lookup USING (region, storage_class)
WHERE len(errors) = 0
GROUP BY ALL
