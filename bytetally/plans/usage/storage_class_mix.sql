-- uses: daily_usage
SELECT
    *,
    standard_gib + multi_regional_gib + nearline_gib + coldline_gib + archive_gib + other_gib AS total_gib,
    (nearline_gib + coldline_gib + archive_gib) / nullif(total_gib, 0) AS cold_share
FROM (
    SELECT
        observation_date, gcp_project,
        sum(if(storage_class IN ('REGIONAL', 'STANDARD'), gibibytes, 0)) AS standard_gib,
        sum(if(storage_class = 'MULTI_REGIONAL', gibibytes, 0)) AS multi_regional_gib,
        sum(if(storage_class = 'NEARLINE', gibibytes, 0)) AS nearline_gib,
        sum(if(storage_class = 'COLDLINE', gibibytes, 0)) AS coldline_gib,
        sum(if(storage_class = 'ARCHIVE', gibibytes, 0)) AS archive_gib,
        sum(if(
            storage_class IN ('REGIONAL', 'STANDARD', 'MULTI_REGIONAL', 'NEARLINE', 'COLDLINE', 'ARCHIVE'), 0, gibibytes
        )) AS other_gib
    FROM daily_usage
    GROUP BY ALL
)
