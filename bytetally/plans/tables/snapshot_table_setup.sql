-- uses: history
SELECT
    observation_date, count(*) AS row_count,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM history
GROUP BY ALL
