SELECT
    gcp_project,
    scheduled_at AT TIME ZONE 'UTC' AS scheduled_at,
    count(*) AS attempt_count,
    count(*) FILTER (exit_code IS DISTINCT FROM 0) AS failed_attempts,
    CASE
        WHEN count(*) FILTER (exit_code = 0 AND attempt = 0) > 0 THEN 'first_try'
        WHEN count(*) FILTER (exit_code = 0) > 0 THEN 'after_retry'
        ELSE 'failed'
    END AS outcome,
    min(finished_at AT TIME ZONE 'UTC') FILTER (exit_code = 0) AS succeeded_at,
    (list(error_message ORDER BY started_at DESC, attempt_id DESC) FILTER (exit_code IS DISTINCT FROM 0))[1]
        AS last_error
FROM collector_attempts
GROUP BY ALL
