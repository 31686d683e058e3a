-- uses: project_month_to_date_spend
WITH judged AS (
    SELECT spend.*, CAST(date_trunc('month', observation_date) AS DATE) AS usage_month, budget_id, amount_usd
    FROM project_month_to_date_spend AS spend JOIN project_budgets USING (gcp_project)
    WHERE amount_usd >= 0 AND isfinite(amount_usd) AND date_trunc('month', budget_month) = usage_month
        AND CAST(set_at AT TIME ZONE 'UTC' AS DATE) <= observation_date
    QUALIFY row_number() OVER (PARTITION BY gcp_project, observation_date ORDER BY set_at DESC, budget_id DESC) = 1
)
SELECT
    gcp_project, usage_month, observation_date AS alert_date, budget_id, amount_usd AS budget_usd,
    month_to_date_usd, projected_month_usd,
    min(observation_date) FILTER (month_to_date_usd > amount_usd) OVER month AS exceeded_date
FROM judged
WHERE projected_month_usd > amount_usd
WINDOW month AS (PARTITION BY gcp_project, usage_month)
QUALIFY observation_date = min(observation_date) OVER month
