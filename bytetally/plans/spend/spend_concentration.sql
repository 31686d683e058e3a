-- uses: monthly_spend_by_bucket
SELECT
    usage_month, gcp_project, bucket_name, spend_usd,
    row_number() OVER ranking AS spend_rank,
    sum(spend_usd) OVER ranking / sum(spend_usd) OVER (PARTITION BY usage_month) AS cumulative_share
FROM monthly_spend_by_bucket
WHERE spend_usd > 0
WINDOW ranking AS (PARTITION BY usage_month ORDER BY round(spend_usd, 6) DESC, gcp_project, bucket_name)
