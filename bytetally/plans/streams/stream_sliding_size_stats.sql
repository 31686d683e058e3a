-- uses: size_deliveries
SELECT
    window_start, region, storage_class,
    count(*) AS point_count,
    count(*) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS late_count,
    avg(total_bytes / 2 ^ 30) AS avg_gib,
    max(total_bytes / 2 ^ 30) AS max_gib
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, observed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM size_deliveries
)
GROUP BY ALL
