-- uses: history, run_retry_outcomes
WITH observed AS (
    SELECT DISTINCT gcp_project, observation_date FROM history WHERE gcp_project IS NOT NULL AND observed_at IS NOT NULL
),
gaps AS (
    SELECT
        gcp_project,
        observation_date + 1 AS gap_start,
        coalesce(lead(observation_date) OVER by_day - 1, max(observation_date) OVER ()) AS gap_end,
        (gap_end - observation_date)::INTEGER AS missing_days,
        lead(observation_date) OVER by_day IS NULL AS is_open
    FROM observed
    WINDOW by_day AS (PARTITION BY gcp_project ORDER BY observation_date)
)
SELECT gaps.*, count(outcome) AS logged_runs, count(*) FILTER (outcome = 'failed') AS failed_runs
FROM gaps
LEFT JOIN run_retry_outcomes AS run
    ON run.gcp_project = gaps.gcp_project AND CAST(scheduled_at AS DATE) BETWEEN gap_start AND gap_end
WHERE missing_days > 0
GROUP BY ALL
