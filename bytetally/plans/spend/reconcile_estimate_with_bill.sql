-- uses: storage_bills, monthly_spend_by_bucket
SELECT
    usage_month, gcp_project, estimated_usd, billed_usd,
    estimated_usd / nullif(billed_usd, 0) AS ratio,
    CASE
        WHEN estimated_usd IS NULL THEN 'no_estimate'
        WHEN billed_usd IS NULL THEN 'not_billed'
        WHEN abs(estimated_usd - billed_usd) <= 0.1 * abs(billed_usd) THEN 'match'
        WHEN estimated_usd > billed_usd THEN 'over'
        ELSE 'under'
    END AS status
FROM storage_bills
FULL JOIN (
    SELECT usage_month, gcp_project, sum(spend_usd) AS estimated_usd
    FROM monthly_spend_by_bucket
    WHERE spend_usd IS NOT NULL AND usage_month IN (SELECT usage_month FROM storage_bills)
    GROUP BY ALL
) USING (usage_month, gcp_project)
