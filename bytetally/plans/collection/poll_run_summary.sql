-- uses: polled_records
SELECT
    series.poll_project,
    series.as_of AT TIME ZONE 'UTC' AS as_of,
    count(*) AS series_count,
    count(*) FILTER (series.metric.type = 'storage.example/storage/v2/total_bytes') AS size_series_count,
    count(record.series_id) AS record_count,
    count(record.first_error) AS invalid_count,
    if(count(record.first_error) = 0, count(record.series_id), 0) AS inserted_count,
    first(record.first_error ORDER BY series.series_id) FILTER (record.first_error IS NOT NULL) AS first_error
FROM metric_series AS series
LEFT JOIN (SELECT * FROM polled_records WHERE source = 'table') AS record ON record.series_id = series.series_id
GROUP BY series.poll_project, series.as_of
