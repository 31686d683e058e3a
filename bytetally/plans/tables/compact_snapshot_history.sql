-- uses: history
SELECT * REPLACE (if(total_bytes = 0, 0, total_bytes) AS total_bytes), count(*) AS copies
FROM history
GROUP BY ALL
