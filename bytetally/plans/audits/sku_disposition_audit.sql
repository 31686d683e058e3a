-- uses: screened_skus, price_lookup
SELECT
    sku_id, description AS sku_description, usd AS first_tier_usd,
    CASE
        WHEN removed_as IS NOT NULL THEN removed_as
        WHEN usd IS NULL THEN 'no_price'
        WHEN EXISTS (
            SELECT 1 FROM price_lookup AS price
            WHERE price.storage_class = sku.storage_class AND price.usd_per_gibibyte_per_month = sku.usd
                AND list_position(sku.regions, price.region) IS NOT NULL
        ) THEN 'sets_price'
        ELSE 'outpriced'
    END AS disposition
FROM screened_skus AS sku
WHERE is_newest
