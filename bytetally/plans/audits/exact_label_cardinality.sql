-- The label profile with exact numbers of distinct values.
-- uses: blank_text
SELECT
    metric_type, label_source, entry.key AS label_key,
    count(*) AS entry_count,
    count(*) FILTER (regexp_matches(coalesce(entry.value, ''), (SELECT blank FROM blank_text))) AS blank_count,
    count(DISTINCT entry.value) AS distinct_values
FROM (
    SELECT metric.type AS metric_type, 'metric' AS label_source, unnest(map_entries(metric.labels)) AS entry
    FROM metric_series
    UNION ALL
    SELECT metric.type, 'resource', unnest(map_entries(resource.labels)) FROM metric_series
)
GROUP BY ALL
