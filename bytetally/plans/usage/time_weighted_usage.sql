-- uses: stream_clean_readings
WITH spans AS (
    SELECT
        *,
        least(
            observed_at + INTERVAL 24 HOURS,
            lead(observed_at) OVER (
                PARTITION BY gcp_project, bucket_name, region, storage_class, storage_type ORDER BY observed_at
            )
        ) AS held_until
    FROM stream_clean_readings
),
pieces AS (
    SELECT
        *,
        (epoch_us(least(held_until, usage_date + INTERVAL 1 DAY)) - epoch_us(greatest(observed_at, usage_date)))
            / 3.6e9 AS hours
    FROM (SELECT *, CAST(observed_at AS DATE) + unnest([0, 1]) AS usage_date FROM spans)
)
SELECT
    usage_date, gcp_project, bucket_name, region, storage_class,
    sum(total_bytes / 2 ^ 30 * hours) AS gib_hours, sum(hours) AS series_hours
FROM pieces
WHERE hours > 0
GROUP BY ALL
