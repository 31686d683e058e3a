-- Each billing line once, with its month.
SELECT DISTINCT *, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month FROM billing_lines
