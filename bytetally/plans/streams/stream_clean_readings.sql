-- uses: size_deliveries
SELECT * EXCLUDE (total_bytes, received_at), max(total_bytes) AS total_bytes, min(received_at) AS first_received_at
FROM size_deliveries
GROUP BY ALL
