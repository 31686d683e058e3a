-- uses: bucket_sizes
WITH baselines AS (
    SELECT
        gcp_project, bucket_name, this.observation_date, this.size_gib,
        list(earlier.size_gib) AS baseline, median(earlier.size_gib) AS median_gib
    FROM bucket_sizes AS this JOIN bucket_sizes AS earlier USING (gcp_project, bucket_name)
    WHERE this.observation_date - earlier.observation_date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(*) >= 14
)
SELECT
    * EXCLUDE (baseline),
    list_median([abs(size - median_gib) FOR size IN baseline]) AS mad_gib,
    if(size_gib > median_gib, 'up', 'down') AS direction
FROM baselines
WHERE abs(size_gib - median_gib) > greatest(6 * mad_gib, median_gib / 4)
