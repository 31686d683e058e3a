-- Each page once, with its parsed body; that is null if the page is unreadable.
SELECT
    *,
    CASE WHEN json_valid(body) AND starts_with(trim(body), '{') THEN from_json(body, '{
        "next_page_token": "VARCHAR",
        "time_series": [{
            "metric": {"type": "VARCHAR", "labels": "MAP(VARCHAR, VARCHAR)"},
            "resource": {"type": "VARCHAR", "labels": "MAP(VARCHAR, VARCHAR)"},
            "points": [{
                "interval": {"end_time": {"seconds": "BIGINT", "nanos": "INTEGER"}},
                "value": {"double_value": "DOUBLE", "int64_value": "BIGINT"}
            }]
        }]
    }') END AS parsed
FROM (SELECT DISTINCT * FROM response_pages)
