-- uses: daily_usage
WITH changes AS (
    SELECT
        gcp_project, bucket_name, region, today.observation_date, storage_class,
        list_position(['STANDARD', 'REGIONAL', 'NEARLINE', 'COLDLINE', 'ARCHIVE'], storage_class) AS coldness,
        today.gibibytes - yesterday.gibibytes AS change
    FROM daily_usage AS today
    JOIN daily_usage AS yesterday USING (gcp_project, bucket_name, region, storage_class)
    WHERE yesterday.observation_date = today.observation_date - 1 AND coldness IS NOT NULL
),
falls AS (
    SELECT * FROM changes
    WHERE change < 0
    QUALIFY row_number() OVER (
        PARTITION BY gcp_project, bucket_name, region, observation_date ORDER BY change, coldness
    ) = 1
)
SELECT
    gcp_project, bucket_name, region, observation_date,
    fall.storage_class AS from_class, rise.storage_class AS to_class,
    least(-fall.change, rise.change) AS moved_gib
FROM falls AS fall JOIN changes AS rise USING (gcp_project, bucket_name, region, observation_date)
WHERE rise.change > 0 AND rise.coldness > fall.coldness
QUALIFY row_number() OVER (
    PARTITION BY gcp_project, bucket_name, region, observation_date ORDER BY rise.change DESC, rise.coldness
) = 1
