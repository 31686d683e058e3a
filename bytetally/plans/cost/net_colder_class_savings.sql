-- uses: daily_usage, price_lookup
WITH offers AS (
    SELECT region, storage_class, usd_per_gibibyte_per_month AS usd, stay, CAST(fee AS DOUBLE) AS fee
    FROM price_lookup
    JOIN (VALUES ('REGIONAL', 0, 0), ('NEARLINE', 30, 0.01), ('COLDLINE', 90, 0.02), ('ARCHIVE', 365, 0.05))
        AS terms(storage_class, stay, fee) USING (storage_class)
    WHERE usd IS NOT NULL
),
activity AS (
    SELECT DISTINCT
        activity_id, gcp_project, bucket_name, region, storage_class,
        greatest(bytes_read, 0) / 2 ^ 30 AS read_gib,
        greatest(bytes_deleted, 0) / 2 ^ 30 AS deleted_gib,
        greatest(deleted_age_days, 0) AS age,
        greatest(object_count, 0) AS objects
    FROM bucket_activity
    WHERE activity_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
),
moves AS (
    SELECT
        gcp_project, bucket_name, present.region, present.storage_class, target.storage_class AS target_class,
        gibibytes,
        gibibytes * (target.usd - present.usd) AS storage_change_usd,
        sum(read_gib * (target.fee - present.fee)) AS retrieval_change_usd,
        sum(deleted_gib * (target.usd * greatest(target.stay - age, 0) - present.usd * greatest(present.stay - age, 0)))
            / 30 AS early_deletion_change_usd,
        max(target.fee * objects) / 1000 AS transition_usd
    FROM daily_usage
    JOIN activity USING (gcp_project, bucket_name, region, storage_class)
    JOIN offers AS present USING (region, storage_class)
    JOIN offers AS target ON target.region = present.region AND target.stay > present.stay
    WHERE observation_date = DATE '2025-04-30' AND gibibytes > 0
    GROUP BY ALL
)
SELECT
    *,
    -12 * (storage_change_usd + retrieval_change_usd + early_deletion_change_usd) - transition_usd AS net_saving_usd
FROM moves
