-- Every delivery of the point feed with its labels, time and values decoded.
SELECT *, make_timestamp((end_nanos // 1000)::BIGINT) AS observed_at
FROM (
    SELECT
        metric.type AS metric_type,
        coalesce(list_sort(map_entries(metric.labels)), []) AS metric_labels,
        coalesce(list_sort(map_entries(resource.labels)), []) AS resource_labels,
        coalesce(resource.labels['project_id'], 'unknown') AS gcp_project,
        coalesce(resource.labels['bucket_name'], 'unknown') AS bucket_name,
        coalesce(resource.labels['location'], 'unknown') AS region,
        coalesce(metric.labels['storage_class'], 'unknown') AS storage_class,
        coalesce(metric.labels['storage_type'], 'unknown') AS storage_type,
        point.interval.end_time.seconds IS NOT NULL AS has_time,
        coalesce(point.interval.end_time.seconds, 0)::HUGEINT * 1000000000
            + coalesce(point.interval.end_time.nanos, 0) AS end_nanos,
        coalesce(point.value.double_value, 0) AS total_bytes,
        coalesce(point.value.int64_value, 0) AS object_count,
        received_at AT TIME ZONE 'UTC' AS received_at
    FROM metric_points
)
