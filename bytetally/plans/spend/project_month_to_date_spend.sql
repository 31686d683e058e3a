-- uses: daily_spend
SELECT
    gcp_project, observation_date, spend_usd,
    sum(spend_usd) OVER (PARTITION BY gcp_project, usage_month ORDER BY observation_date) AS month_to_date_usd,
    month_to_date_usd + spend_usd * (last_day(observation_date) - observation_date) AS projected_month_usd
FROM (
    SELECT gcp_project, usage_month, observation_date, sum(spend_usd) AS spend_usd
    FROM daily_spend
    WHERE spend_usd IS NOT NULL
    GROUP BY ALL
)
