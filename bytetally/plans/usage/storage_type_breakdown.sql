-- uses: stream_clean_readings, price_lookup
SELECT
    observation_date, gcp_project, storage_type,
    count(*) AS series_count,
    sum(gib) AS gibibytes,
    sum(gib) / nullif(sum(sum(gib)) OVER (PARTITION BY observation_date, gcp_project), 0) AS project_share,
    sum(gib * usd_per_gibibyte_per_month) AS monthly_cost_usd
FROM (
    SELECT
        CAST(observed_at AS DATE) AS observation_date, gcp_project, bucket_name, region, storage_class, storage_type,
        arg_max(total_bytes, observed_at) / 2 ^ 30 AS gib
    FROM stream_clean_readings
    GROUP BY ALL
)
LEFT JOIN price_lookup USING (region, storage_class)
GROUP BY observation_date, gcp_project, storage_type
