-- uses: bucket_sizes
WITH RECURSIVE lives AS (
    SELECT
        [gcp_project, bucket_name] AS bucket,
        min(observation_date) AS first_day, max(observation_date) AS last_day,
        arg_min(size_gib, observation_date) AS first_size, arg_max(size_gib, observation_date) AS last_size
    FROM bucket_sizes
    GROUP BY ALL
),
links AS (
    SELECT earlier.bucket AS source, later.bucket AS target
    FROM lives AS earlier JOIN lives AS later ON later.first_size = earlier.last_size
    WHERE earlier.last_size > 0 AND later.first_day - earlier.last_day BETWEEN 0 AND 3
        AND later.first_day > earlier.first_day
    QUALIFY count(*) OVER (PARTITION BY earlier.bucket) = 1 AND count(*) OVER (PARTITION BY later.bucket) = 1
),
chains AS (
    SELECT source AS bucket, source AS origin, 0 AS hops FROM links WHERE source NOT IN (SELECT target FROM links)
    UNION ALL
    SELECT target, origin, hops + 1 FROM chains JOIN links ON source = bucket
)
SELECT
    bucket[1] AS gcp_project, bucket[2] AS bucket_name, origin[1] AS origin_project, origin[2] AS origin_bucket,
    hops, (count(*) OVER (PARTITION BY origin))::INTEGER AS chain_length
FROM chains
