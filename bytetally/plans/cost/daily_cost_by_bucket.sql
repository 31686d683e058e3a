-- uses: priced_history
SELECT
    observation_date, gcp_project, bucket_name,
    max(gibibytes) AS gibibytes, max(monthly_cost_usd) AS monthly_cost_usd,
    region, storage_class
FROM priced_history
GROUP BY ALL
