-- The bucket counts that the daily sketches estimate.
-- uses: history
WITH seen AS (
    SELECT DISTINCT observation_date AS seen_on, region, [gcp_project, bucket_name] AS bucket
    FROM history
    WHERE observed_at IS NOT NULL AND region IS NOT NULL AND gcp_project IS NOT NULL AND bucket_name IS NOT NULL
)
SELECT
    observation_date, region,
    count(*) FILTER (seen_on = observation_date) AS buckets_day,
    count(DISTINCT bucket) AS buckets_30d
FROM (SELECT DISTINCT seen_on AS observation_date, region FROM seen) JOIN seen USING (region)
WHERE observation_date - seen_on BETWEEN 0 AND 29
GROUP BY observation_date, region
