-- uses: monthly_spend_by_bucket
SELECT
    usage_month, gcp_project,
    (row_number() OVER (project ORDER BY round(spend_usd, 6) DESC, bucket_name))::INTEGER AS spend_rank,
    bucket_name, spend_usd,
    spend_usd / sum(spend_usd) OVER project AS project_share
FROM monthly_spend_by_bucket
WHERE spend_usd > 0
WINDOW project AS (PARTITION BY usage_month, gcp_project)
QUALIFY spend_rank <= 5
