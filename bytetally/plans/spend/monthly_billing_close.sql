-- uses: bill
WITH months AS (
    SELECT CAST(month AS DATE) AS statement_month, (month + INTERVAL '1 month 3 days') AT TIME ZONE 'UTC' AS closes_at
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 MONTH) AS calendar(month)
),
posted AS (
    SELECT *
    FROM bill JOIN months ON statement_month >= usage_month AND closes_at > export_time
    QUALIFY statement_month = min(statement_month) OVER (PARTITION BY line_id)
)
SELECT
    statement_month, gcp_project, bucket_name,
    count(*) AS line_count,
    CAST(sum(if(usage_date >= statement_month AND cost_micros >= 0, cost_micros, 0)) AS BIGINT) AS charge_micros,
    CAST(sum(if(usage_date >= statement_month AND cost_micros < 0, cost_micros, 0)) AS BIGINT) AS credit_micros,
    CAST(sum(if(usage_date < statement_month, cost_micros, 0)) AS BIGINT) AS adjustment_micros,
    CAST(sum(cost_micros) AS BIGINT) AS total_micros,
    max(closes_at) <= (SELECT max(export_time) FROM bill) AS is_closed
FROM posted
GROUP BY statement_month, gcp_project, bucket_name
