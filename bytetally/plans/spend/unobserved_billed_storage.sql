-- uses: bill, bucket_sizes
SELECT
    usage_month, gcp_project, bucket_name,
    count(DISTINCT usage_date) AS billed_days,
    count(DISTINCT usage_date) FILTER (size_gib IS NULL) AS unobserved_days,
    sum(cost_micros) / 1e6 AS billed_usd,
    sum(cost_micros) FILTER (size_gib IS NULL) / 1e6 AS unobserved_usd
FROM bill
LEFT JOIN (SELECT * RENAME (observation_date AS usage_date) FROM bucket_sizes)
    USING (gcp_project, bucket_name, usage_date)
WHERE pricing_unit = 'GIBIBYTE_MONTH' AND gcp_project IS NOT NULL AND bucket_name IS NOT NULL
GROUP BY ALL
HAVING unobserved_days > 0
