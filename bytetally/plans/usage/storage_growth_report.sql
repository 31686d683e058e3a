-- uses: history
SELECT observation_date AS date, bucket_name, avg(total_bytes) / 2 ^ 30 AS avg_gb
FROM history
GROUP BY ALL
