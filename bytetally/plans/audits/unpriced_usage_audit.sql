-- uses: history, price_lookup
WITH priced AS (SELECT * FROM price_lookup WHERE region IS NOT NULL AND usd_per_gibibyte_per_month IS NOT NULL)
SELECT
    region, storage_class,
    CASE
        WHEN region IS NULL OR storage_class IS NULL THEN 'null_key'
        WHEN region NOT IN (SELECT region FROM priced) THEN 'region_not_listed'
        WHEN storage_class NOT IN (SELECT storage_class FROM priced) THEN 'class_never_priced'
        ELSE 'class_not_in_region'
    END AS reason,
    count(*) AS snapshot_count,
    count(DISTINCT (gcp_project, bucket_name)) FILTER (gcp_project IS NOT NULL AND bucket_name IS NOT NULL)
        AS bucket_count,
    max(observed_at) AS last_observed_at
FROM history ANTI JOIN priced USING (region, storage_class)
GROUP BY region, storage_class
