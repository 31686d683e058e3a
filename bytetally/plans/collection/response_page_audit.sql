-- uses: readable_pages
WITH polls AS (
    SELECT
        poll_project, as_of,
        count(*) AS page_count,
        count(*) FILTER (parsed IS NULL) AS unreadable_pages,
        coalesce(sum(len(parsed.time_series)), 0)::BIGINT AS series_count,
        coalesce(list(page_token) FILTER (page_token IS NOT NULL), []) AS fetched,
        coalesce(list(DISTINCT parsed.next_page_token) FILTER (parsed.next_page_token <> ''), []) AS named
    FROM readable_pages
    GROUP BY ALL
)
SELECT
    poll_project,
    as_of AT TIME ZONE 'UTC' AS as_of,
    page_count,
    deliveries - page_count AS repeated_deliveries,
    unreadable_pages, series_count,
    len(list_filter(named, lambda token: NOT list_contains(fetched, token))) AS missing_pages,
    len(list_filter(fetched, lambda token: NOT list_contains(named, token))) AS orphan_pages,
    unreadable_pages + missing_pages + orphan_pages = 0 AS is_complete
FROM polls
JOIN (SELECT poll_project, as_of, count(*) AS deliveries FROM response_pages GROUP BY ALL) USING (poll_project, as_of)
