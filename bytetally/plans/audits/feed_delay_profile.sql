-- uses: stream_clean_readings
SELECT
    CAST(observed_at AS DATE) AS observation_date, region,
    count(*) AS reading_count,
    count(*) FILTER (first_received_at <= observed_at + INTERVAL 5 MINUTES) / count(*) AS within_5_minutes,
    count(*) FILTER (first_received_at <= observed_at + INTERVAL 1 HOUR) / count(*) AS within_1_hour,
    count(*) FILTER (first_received_at <= observed_at + INTERVAL 6 HOURS) / count(*) AS within_6_hours,
    count(*) FILTER (first_received_at <= observed_at + INTERVAL 24 HOURS) / count(*) AS within_24_hours,
    max(epoch(first_received_at - observed_at)) / 3600 AS longest_delay_hours
FROM stream_clean_readings
GROUP BY ALL
