-- uses: daily_spend
SELECT
    observation_date, gcp_project,
    sum(gibibytes) AS gibibytes,
    coalesce(sum(gibibytes) FILTER (usd_per_gibibyte_per_month IS NULL), 0) AS unpriced_gib,
    sum(gibibytes * usd_per_gibibyte_per_month) AS monthly_cost_usd,
    sum(gibibytes * usd_per_gibibyte_per_month) FILTER (size_rank = 1) AS peaks_usd
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY observation_date, gcp_project, region, storage_class ORDER BY gibibytes DESC
        ) AS size_rank
    FROM daily_spend
)
GROUP BY ALL
