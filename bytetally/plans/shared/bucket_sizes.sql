-- Each bucket's size of each observed day.
-- uses: daily_usage
SELECT gcp_project, bucket_name, observation_date, sum(gibibytes) AS size_gib
FROM daily_usage
GROUP BY ALL
