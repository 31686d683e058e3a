-- uses: daily_usage, price_lookup
WITH idle AS (
    SELECT gcp_project, bucket_name, region, storage_class, min(gibibytes) AS gibibytes
    FROM daily_usage
    WHERE observation_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
    GROUP BY ALL
    HAVING count(*) >= 20 AND count(DISTINCT gibibytes) = 1 AND min(gibibytes) > 0
        AND bool_or(observation_date = DATE '2025-04-30')
),
prices AS (
    SELECT
        region, storage_class, usd_per_gibibyte_per_month AS usd,
        list_position(['REGIONAL', 'NEARLINE', 'COLDLINE', 'ARCHIVE'], storage_class) AS coldness
    FROM price_lookup
)
SELECT
    idle.*,
    target.storage_class AS target_class,
    gibibytes * present.usd AS monthly_cost_usd,
    gibibytes * (present.usd - target.usd) AS monthly_saving_usd
FROM idle
JOIN prices AS present USING (region, storage_class)
JOIN prices AS target
    ON target.region = idle.region AND target.coldness > present.coldness AND target.usd < present.usd
QUALIFY row_number() OVER (
    PARTITION BY gcp_project, bucket_name, idle.region, idle.storage_class ORDER BY target.usd, target.coldness
) = 1
