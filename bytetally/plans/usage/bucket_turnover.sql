-- uses: history
WITH today AS (
    SELECT
        *,
        observation_date = min(observation_date) OVER bucket AS is_first,
        observation_date = max(observation_date) OVER bucket AS is_last
    FROM (SELECT DISTINCT gcp_project, bucket_name, observation_date FROM history)
    WHERE gcp_project IS NOT NULL AND bucket_name IS NOT NULL AND observation_date IS NOT NULL
    WINDOW bucket AS (PARTITION BY gcp_project, bucket_name)
),
yesterday AS (SELECT * REPLACE (observation_date + 1 AS observation_date) FROM today)
SELECT
    observation_date,
    count(today.is_first) AS active_buckets,
    count(*) FILTER (today.is_first) AS new_buckets,
    count(*) FILTER (NOT today.is_first AND yesterday.is_first IS NULL) AS returned_buckets,
    count(*) FILTER (today.is_first IS NULL) AS dropped_buckets,
    count(*) FILTER (yesterday.is_last) AS gone_buckets
FROM today FULL JOIN yesterday USING (gcp_project, bucket_name, observation_date)
GROUP BY ALL
HAVING active_buckets > 0
