-- uses: bucket_sizes
SELECT
    gcp_project, bucket_name,
    count(*)::INTEGER AS observed_days,
    max(observation_date) AS last_date,
    if(count(DISTINCT size_gib) = 1, 0, regr_slope(size_gib, day)) AS slope_gib_per_day,
    if(count(DISTINCT size_gib) = 1, NULL, corr(size_gib, day) ^ 2) AS r_squared,
    greatest(regr_intercept(size_gib, day) + slope_gib_per_day * 30, 0) AS projected_gib
FROM (
    SELECT *, observation_date - max(observation_date) OVER (PARTITION BY gcp_project, bucket_name) AS day
    FROM bucket_sizes
)
GROUP BY gcp_project, bucket_name
HAVING count(*) >= 7
