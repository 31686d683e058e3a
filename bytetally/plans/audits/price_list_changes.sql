-- uses: screened_skus
WITH listings AS (
    SELECT export_time, sku_id, max(usd) AS usd, dense_rank() OVER (ORDER BY export_time) AS number
    FROM screened_skus
    WHERE export_time IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY export_time, sku_id
)
SELECT
    exports.export_time, sku_id,
    CASE
        WHEN earlier.export_time IS NULL THEN 'added'
        WHEN later.export_time IS NULL THEN 'removed'
        WHEN earlier.usd IS DISTINCT FROM later.usd THEN 'repriced'
    END AS change_type,
    earlier.usd AS old_usd, later.usd AS new_usd
FROM listings AS later
FULL JOIN (SELECT * REPLACE (number + 1 AS number) FROM listings) AS earlier USING (sku_id, number)
JOIN (SELECT DISTINCT number, export_time FROM listings WHERE number > 1) AS exports USING (number)
WHERE change_type IS NOT NULL
