-- uses: price_candidates
WITH listings AS (
    SELECT *, dense_rank() OVER (ORDER BY export_time) AS number
    FROM (SELECT export_time, region, storage_class, max(usd) AS usd FROM price_candidates GROUP BY ALL)
    WHERE export_time IS NOT NULL AND region IS NOT NULL AND usd IS NOT NULL
),
runs AS (
    SELECT region, storage_class, usd, island, min(export_time) AS valid_from, max(number) AS last_number
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY region, storage_class, usd ORDER BY number) AS island
        FROM listings
    )
    GROUP BY ALL
)
SELECT
    region, storage_class, valid_from,
    (SELECT min(export_time) FROM listings WHERE number = last_number + 1) AS valid_to,
    usd AS usd_per_gibibyte_per_month
FROM runs
