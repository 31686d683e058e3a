-- uses: usage_with_ends, price_lookup
WITH changes AS (
    SELECT
        *,
        gibibytes - coalesce(lag(gibibytes) OVER by_day, 0) AS change,
        observation_date = min(observation_date) OVER (PARTITION BY gcp_project) AS is_first,
        CAST(date_trunc('month', observation_date) AS DATE) AS usage_month,
        MAP {'NEARLINE': 30, 'COLDLINE': 90, 'ARCHIVE': 365}[storage_class] AS minimum_stay
    FROM usage_with_ends LEFT JOIN price_lookup USING (region, storage_class)
    WINDOW by_day AS (PARTITION BY gcp_project, bucket_name, region, storage_class ORDER BY observation_date)
),
stacked AS (
    SELECT
        *,
        sum(abs(change)) OVER (
            PARTITION BY gcp_project, bucket_name, region, storage_class, sign(change) ORDER BY observation_date
        ) AS high,
        high - abs(change) AS low
    FROM changes
    WHERE minimum_stay IS NOT NULL
),
lots AS (
    SELECT
        fall.*,
        least(fall.high, rise.high) - greatest(fall.low, rise.low) AS gib,
        if(rise.is_first, 0, greatest(fall.minimum_stay - (fall.observation_date - rise.observation_date), 0))
            AS unserved_days
    FROM stacked AS fall JOIN stacked AS rise USING (gcp_project, bucket_name, region, storage_class)
    WHERE fall.change < 0 AND rise.change > 0 AND gib > 0
)
SELECT
    usage_month, gcp_project, bucket_name, region, storage_class,
    sum(gib) AS deleted_gib,
    sum(if(unserved_days > 0, gib, 0)) AS early_gib,
    sum(gib * unserved_days / 30 * usd_per_gibibyte_per_month) AS fee_usd
FROM lots
GROUP BY ALL
