-- uses: history
SELECT
    observation_date, gcp_project,
    sum(rows)::BIGINT AS row_count,
    count(*) AS observation_count,
    sum(rows - sizes)::BIGINT AS repeated_rows,
    count(*) FILTER (sizes > 1) AS conflicting_observations
FROM (
    SELECT * EXCLUDE (total_bytes), count(*) AS rows, count(DISTINCT [total_bytes]) AS sizes
    FROM history
    GROUP BY ALL
)
GROUP BY ALL
HAVING row_count > observation_count
