-- uses: daily_spend
SELECT
    usage_month, gcp_project, region, storage_class,
    count(DISTINCT (gcp_project, bucket_name)) AS bucket_count,
    sum(gib_months) AS gib_months, sum(spend_usd) AS spend_usd
FROM daily_spend
GROUP BY usage_month, CUBE (gcp_project, region, storage_class)
