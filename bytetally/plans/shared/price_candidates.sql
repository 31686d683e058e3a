-- Every price that any export offers for a region and class.
-- uses: screened_skus
SELECT export_time, is_newest, unnest(regions) AS region, storage_class, usd, tiers
FROM screened_skus
WHERE removed_as IS NULL
