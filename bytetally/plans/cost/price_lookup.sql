-- uses: price_candidates
SELECT region, storage_class, max(usd) AS usd_per_gibibyte_per_month
FROM price_candidates
WHERE is_newest
GROUP BY ALL
