-- uses: bill, monthly_spend_by_bucket
SELECT
    usage_month, gcp_project, bucket_name,
    coalesce(spend_usd / sum(spend_usd) OVER (PARTITION BY usage_month, gcp_project), 1) AS share,
    pool * share AS allocated_usd
FROM (SELECT usage_month, gcp_project, sum(cost_micros) / 1e6 AS pool FROM bill WHERE bucket_name IS NULL GROUP BY ALL)
LEFT JOIN (SELECT * FROM monthly_spend_by_bucket WHERE spend_usd > 0) USING (usage_month, gcp_project)
