-- uses: daily_spend
SELECT
    usage_month, gcp_project, bucket_name,
    count(DISTINCT observation_date)::INTEGER AS observed_days,
    sum(gib_months) AS gib_months,
    coalesce(sum(gib_months) FILTER (usd_per_gibibyte_per_month IS NULL), 0) AS unpriced_gib_months,
    sum(spend_usd) AS spend_usd
FROM daily_spend
GROUP BY ALL
