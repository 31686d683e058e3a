-- uses: run_retry_outcomes
SELECT
    CAST(scheduled_at AS DATE) AS run_date,
    coalesce(regexp_replace(string_split(last_error, chr(10))[1], '\d+', '#', 'g'), '(no message)') AS cause,
    count(*) AS run_count,
    sum(failed_attempts)::BIGINT AS failed_attempts,
    count(*) FILTER (outcome <> 'failed') AS recovered_runs,
    count(*) FILTER (outcome = 'failed') AS lost_runs,
    count(DISTINCT gcp_project) FILTER (outcome = 'failed') AS projects_with_lost_runs
FROM run_retry_outcomes
WHERE failed_attempts > 0
GROUP BY ALL
