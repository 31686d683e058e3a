-- The examples that rates are fitted to: each project month's usage by region and class, and its bill.
-- uses: daily_spend, storage_bills
SELECT usage_month, gcp_project, billed_usd, region, storage_class, sum(gib_months) AS gib_months
FROM daily_spend JOIN storage_bills USING (usage_month, gcp_project)
WHERE billed_usd > 0 AND gib_months > 0
GROUP BY ALL
