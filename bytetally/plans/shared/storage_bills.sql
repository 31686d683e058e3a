-- What each project was billed for stored bytes in each month.
-- uses: bill
SELECT usage_month, gcp_project, sum(cost_micros) / 1e6 AS billed_usd
FROM bill
WHERE pricing_unit = 'GIBIBYTE_MONTH'
GROUP BY ALL
