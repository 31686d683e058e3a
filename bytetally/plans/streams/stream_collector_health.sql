-- uses: poll_run_summary
WITH polls AS (
    SELECT
        *,
        max(as_of) FILTER (first_error IS NULL) OVER (PARTITION BY poll_project) AS succeeded_at,
        succeeded_at IS NULL OR as_of > succeeded_at AS in_streak
    FROM poll_run_summary
)
SELECT
    poll_project,
    count(*) AS poll_count,
    CAST(sum(record_count) AS BIGINT) AS retrieved_count,
    CAST(sum(inserted_count) AS BIGINT) AS inserted_count,
    max(as_of) AS last_poll_at,
    max(succeeded_at) AS last_success_at,
    count(*) FILTER (in_streak) AS failure_streak,
    min(as_of) FILTER (in_streak) AS failing_since,
    arg_max(first_error, as_of) AS last_error,
    CASE
        WHEN bool_or(in_streak) THEN 'failing'
        WHEN max(as_of) < TIMESTAMP '2025-05-15' THEN 'silent'
        WHEN arg_max(record_count, as_of) = 0 THEN 'no_metrics'
        ELSE 'ok'
    END AS status
FROM polls
GROUP BY poll_project
