-- uses: bill
WITH buckets AS (
    SELECT DISTINCT gcp_project, bucket_name
    FROM bucket_snapshots
    WHERE storage_class = 'MULTI_REGIONAL' AND gcp_project IS NOT NULL AND bucket_name IS NOT NULL
),
main_skus AS (
    SELECT gcp_project, bucket_name, first(sku_id ORDER BY cost DESC, sku_id) AS sku_id
    FROM (
        SELECT gcp_project, bucket_name, sku_id, sum(cost_micros) AS cost
        FROM bill
        WHERE pricing_unit = 'GIBIBYTE_MONTH'
        GROUP BY ALL
    )
    GROUP BY ALL
),
descriptions AS (
    SELECT sku.id AS sku_id, first(sku.description ORDER BY export_time DESC, sku.description) AS description
    FROM pricing_export
    WHERE export_time IS NOT NULL AND sku.description IS NOT NULL
    GROUP BY ALL
)
SELECT
    gcp_project, bucket_name, sku_id,
    CASE WHEN description IS NOT NULL THEN coalesce(
        [upper(word) FOR word IN ['Nearline', 'Coldline', 'Archive', 'Standard'] IF contains(description, word)][1],
        'UNKNOWN'
    ) END AS billed_class,
    contains(description, 'Dual-region') AS is_dual_region
FROM buckets
LEFT JOIN main_skus USING (gcp_project, bucket_name)
LEFT JOIN descriptions USING (sku_id)
