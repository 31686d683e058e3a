SELECT
    coalesce(resource.labels['project_id'], 'unknown') AS gcp_project,
    coalesce(resource.labels['bucket_name'], 'unknown') AS bucket_name,
    coalesce(resource.labels['location'], 'unknown') AS region,
    coalesce(metric.labels['storage_class'], 'unknown') AS storage_class,
    coalesce(metric.labels['storage_type'], 'unknown') AS storage_type,
    make_timestamp(point.interval.end_time.seconds * 1000000 + coalesce(point.interval.end_time.nanos, 0) // 1000)
        AS observed_at,
    max(coalesce(point.value.double_value, 0)) AS total_bytes,
    count(*) AS copies,
    min(as_of AT TIME ZONE 'UTC') AS first_polled_at
FROM (SELECT as_of, metric, resource, unnest(points) AS point FROM metric_series)
WHERE metric.type = 'storage.example/storage/v2/total_bytes'
    AND point.interval.end_time.seconds IS NOT NULL
    AND coalesce(point.value.double_value, 0) >= 0 AND isfinite(coalesce(point.value.double_value, 0))
GROUP BY ALL
