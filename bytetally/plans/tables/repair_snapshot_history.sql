-- uses: history, blank_text
WITH respelled AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS row_id,
        translate(region, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS new_region,
        if(storage_class = 'STANDARD', 'REGIONAL', storage_class) AS new_class,
        if(NOT regexp_matches(bucket_name, blank), nullif(bucket_name, 'unknown'), NULL) AS known_bucket,
        if(NOT regexp_matches(gcp_project, blank), nullif(gcp_project, 'unknown'), NULL) AS known_project,
        if(NOT regexp_matches(new_region, blank), nullif(new_region, 'unknown'), NULL) AS known_region,
        if(NOT regexp_matches(new_class, blank), nullif(new_class, 'unknown'), NULL) AS known_class
    FROM (SELECT *, (SELECT blank FROM blank_text) AS blank FROM history)
),
agreed AS (
    SELECT
        own.row_id,
        if(count(DISTINCT near.known_project) = 1, min(near.known_project), NULL) AS agreed_project,
        if(count(DISTINCT near.known_region) = 1, min(near.known_region), NULL) AS agreed_region,
        if(count(DISTINCT near.known_class) = 1, min(near.known_class), NULL) AS agreed_class
    FROM respelled AS own JOIN respelled AS near USING (known_bucket)
    WHERE abs(own.observation_date - near.observation_date) <= 3
        AND (own.known_project IS NULL OR own.known_region IS NULL OR own.known_class IS NULL)
    GROUP BY own.row_id
),
repaired AS (
    SELECT
        *,
        coalesce(known_project, agreed_project, gcp_project) AS final_project,
        coalesce(known_region, agreed_region, new_region) AS final_region,
        coalesce(known_class, agreed_class, new_class) AS final_class
    FROM respelled LEFT JOIN agreed USING (row_id)
)
SELECT
    observed_at, final_region AS region, final_project AS gcp_project, bucket_name, final_class AS storage_class,
    total_bytes,
    list_filter([
        if(final_project IS DISTINCT FROM repaired.gcp_project, 'gcp_project', NULL),
        if(final_region IS DISTINCT FROM repaired.region, 'region', NULL),
        if(final_class IS DISTINCT FROM repaired.storage_class, 'storage_class', NULL)
    ], lambda name: name IS NOT NULL) AS repaired_columns,
    observed_at IS NOT NULL AND coalesce(total_bytes >= 0, false) AND len(list_filter(
        [final_region, final_project, bucket_name, final_class], lambda text: NOT regexp_matches(text, blank)
    )) = 4 AS is_valid
FROM repaired
