-- Every row of the price list with the rule that removes it, if any, and the keys that it would price.
SELECT
    *,
    CASE
        WHEN service IS DISTINCT FROM 'Cloud Storage' THEN 'other_service'
        WHEN pricing_unit IS DISTINCT FROM 'GIBIBYTE_MONTH' THEN 'other_unit'
        WHEN contains(description, 'Storage') IS NOT TRUE THEN 'not_storage'
        WHEN regexp_matches(description, 'Operations|Network|Egress|Retrieval|Replication|Autoclass')
            THEN 'excluded_word'
        WHEN coalesce(len(places), 0) = 0 THEN 'no_location'
        WHEN contains(description, 'Dual-region') AND NOT is_multi_region THEN 'dual_region'
    END AS removed_as,
    coalesce(
        ['MULTI_REGIONAL', 'NEARLINE', 'COLDLINE', 'ARCHIVE', 'REGIONAL'][list_position(
            [contains(description, word) FOR word IN ['Multi-region', 'Nearline', 'Coldline', 'Archive', 'Standard']],
            true
        )],
        'UNKNOWN'
    ) AS storage_class,
    if(is_multi_region, [nullif(lower(regexp_extract(description, '(\w+)\s+Multi-region', 1)), '')], places) AS regions
FROM (
    SELECT
        export_time AT TIME ZONE 'UTC' AS export_time,
        export_time = max(export_time) OVER () AS is_newest,
        service.description AS service, pricing_unit,
        sku.id AS sku_id, sku.description AS description,
        contains(sku.description, 'Multi-region') AS is_multi_region,
        list_filter(geo_taxonomy.regions, lambda place: place <> 'global') AS places,
        list_price.tiered_rates AS tiers,
        list_price.tiered_rates[1].usd_amount AS usd
    FROM pricing_export
)
