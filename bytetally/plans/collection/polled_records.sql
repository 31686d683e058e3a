-- The record that each polled size series gives, from the series table and from raw pages.
-- uses: readable_pages, blank_text
WITH series AS (
    SELECT 'table' AS source, series_id, poll_project, as_of, metric, resource, points FROM metric_series
    UNION ALL
    SELECT 'pages', row_number() OVER (), poll_project, as_of, one.metric, one.resource, one.points
    FROM (SELECT poll_project, as_of, unnest(parsed.time_series) AS one FROM readable_pages)
),
timed AS (
    SELECT
        *,
        coalesce(point.interval.end_time.seconds, 0)::HUGEINT * 1000000000
            + coalesce(point.interval.end_time.nanos, 0) AS end_nanos,
        (epoch_us(as_of) // 1000000)::HUGEINT * 1000000000 AS poll_nanos
    FROM (SELECT * EXCLUDE (points), unnest(points) AS point, generate_subscripts(points, 1) AS position FROM series)
    WHERE metric.type = 'storage.example/storage/v2/total_bytes'
),
records AS (
    SELECT
        source, series_id, poll_project, as_of,
        make_timestamp((end_nanos // 1000)::BIGINT) AS observed_at,
        coalesce(resource.labels['location'], 'unknown') AS region,
        coalesce(resource.labels['project_id'], 'unknown') AS gcp_project,
        coalesce(resource.labels['bucket_name'], 'unknown') AS bucket_name,
        coalesce(metric.labels['storage_class'], 'unknown') AS storage_class,
        coalesce(point.value.double_value, 0) AS total_bytes,
        (SELECT blank FROM blank_text) AS blank
    FROM timed
    WHERE end_nanos > poll_nanos - 86400000000000 AND end_nanos <= poll_nanos
    QUALIFY row_number() OVER (PARTITION BY source, series_id ORDER BY end_nanos DESC, position) = 1
)
SELECT
    * EXCLUDE (blank),
    CAST(observed_at AS DATE) AS observation_date,
    CASE
        WHEN regexp_matches(region, blank) THEN 'region cannot be null or empty'
        WHEN regexp_matches(gcp_project, blank) THEN 'gcpProjectId cannot be null or empty'
        WHEN regexp_matches(bucket_name, blank) THEN 'bucketName cannot be null or empty'
        WHEN regexp_matches(storage_class, blank) THEN 'storageClass cannot be null or empty'
        WHEN total_bytes < 0 THEN 'totalBytes cannot be negative'
    END AS first_error
FROM records
