"""Tests for ingesting time series and raw response pages, and for the scheduled daily collection job."""

import json
import logging
from datetime import datetime

import pytest

from bytetally.jobs.collector import (
    ALL_PROJECTS,
    RunSettings,
    collect_pages,
    collect_series,
    run_daily_collection,
)
from bytetally.operators.pages import UNREADABLE_PAGE_ERROR, parse_pages
from bytetally.operators.polls import validate_series, filter_metric_scope
from bytetally.sources.inputs import HISTORY, PAGES, POLLED_SERIES
from bytetally.sources.json_files import write_landing_pages
from bytetally.sources.snapshot_table import MissingTableError
from tests.compare import assert_same_rows, to_tuples
from tests.rows import (
    parse_utc,
    day,
    make_input_df,
    labels,
    page,
    point,
    series,
    snapshot,
)

AS_OF = "2024-03-02 00:00:00.750"
NOON = "2024-03-01 12:00"


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([point("2024-03-01 23:00", 2), point(NOON, 1)], ("2024-03-01 23:00", 2)),
        ([point(NOON, 1), None, point("2024-03-01 23:00", 2)], ("2024-03-01 23:00", 2)),
        ([point("2024-03-02 00:00", 2), point(NOON, 1)], ("2024-03-02 00:00", 2)),
        ([point("2024-03-02 00:00", 2, nanos=1), point(NOON, 1)], (NOON, 1)),
        ([point("2024-03-01 00:00", 2, nanos=1)], ("2024-03-01 00:00", 2)),
        ([point(NOON, 1, nanos=999_999_999)], ("2024-03-01 12:00:00.999999", 1)),
        ([point(NOON, 1, nanos=1), point(NOON, 2, nanos=2)], (NOON, 2)),
        ([point(NOON, 1, nanos=None), point(NOON, 2, nanos=0)], (NOON, 1)),
        (
            [point("2024-03-01 12:00:01", 1, nanos=-1), point(NOON, 2, nanos=10**9)],
            ("2024-03-01 12:00:01", 2),
        ),
        ([point(NOON, None)], (NOON, 0)),
        (
            [
                {"interval": {"end_time": {"seconds": 2**63 - 1, "nanos": 5}}},
                point(NOON, 1),
            ],
            (NOON, 1),
        ),
        ([point("2024-03-01 00:00")], None),
        ([point(None)], None),
        ([], None),
        (None, None),
    ],
)
def test_selects_latest_point_within_last_24_hours(spark, points, expected):
    records_df = validate_series(
        make_input_df(spark, POLLED_SERIES, [series(AS_OF, points)])
    ).filter("is_record")
    expected_rows = [(parse_utc(expected[0]), expected[1])] if expected else []
    assert to_tuples(records_df.select("observed_at", "total_bytes")) == expected_rows


def test_missing_and_misplaced_labels_default_to_unknown(spark):
    resource = {
        "labels": {"bucket_name": "b", "location": None, "storage_class": "ARCHIVE"}
    }
    row = series(AS_OF, [point(NOON)], storage_class=None) | {"resource": resource}
    validated_df = validate_series(make_input_df(spark, POLLED_SERIES, [row]))
    assert to_tuples(
        validated_df.select(
            "gcp_project", "bucket_name", "region", "storage_class", "first_error"
        )
    ) == [("unknown", "b", "unknown", "unknown", None)]


def test_filters_by_metric_and_optional_project(spark):
    series_df = make_input_df(
        spark,
        POLLED_SERIES,
        [series(AS_OF, []), series(AS_OF, [], "q"), series(AS_OF, [], metric="other")],
    )
    assert filter_metric_scope(series_df).count() == 2
    assert filter_metric_scope(series_df, project="q").count() == 1
    assert filter_metric_scope(series_df, "other").count() == 1


def test_invalid_record_fails_only_its_own_poll(spark, table, reports):
    series_rows = [
        series(AS_OF, [point(NOON, 5)], "good"),
        series(AS_OF, [point(NOON, 5)], "good", storage_type="noncurrent"),
        series(AS_OF, [point(NOON, -5)], "good", metric="other"),
        series(AS_OF, [point(NOON, 5)], "bad"),
        series(AS_OF, [point(NOON, -5)], "bad"),
        series(AS_OF, [point(NOON, 5)], "bad", region=""),
        series(AS_OF, [], "quiet"),
    ]
    result = collect_series(
        make_input_df(spark, POLLED_SERIES, series_rows), table, reports
    )

    assert (result.retrieved, result.inserted, result.failed) == (5, 2, 1)
    assert to_tuples(result.failed_polls()) == [
        ("bad", parse_utc(AS_OF), 2, "totalBytes cannot be negative")
    ]
    assert (
        to_tuples(table.scan())
        == [(parse_utc(NOON), "north1", "good", "b", "REGIONAL", 5, day("2024-03-01"))]
        * 2
    )


def body(*sizes: float, **fields) -> str:
    return json.dumps(
        {"time_series": [labels() | {"points": [point(NOON, size)]} for size in sizes]}
        | fields
    )


def test_page_is_readable_only_if_body_is_single_json_object_matching_schema(spark):
    valid_bodies = [
        "{}",
        body(1, surprise=[1]),
        " " + body() + "\n",
        '{"time_series": null}',
    ]
    # These bodies are intentionally malformed.
    malformed_bodies = [
        None,
        "",
        "null",
        "7",
        "<html>",
        body(1)[:-2],
        body() + "x",
        body() * 2,
        "{},{}",
        "{}]",
        "[{}]",
    ]
    malformed_bodies += [
        "{'time_series': []}",
        '{"time_series": {}}',
        '{"time_series": [{"points": 3}]}',
        body(float("nan")),
    ]
    parsed_df = parse_pages(
        make_input_df(
            spark,
            PAGES,
            [page(text, AS_OF) for text in valid_bodies + malformed_bodies],
        )
    )
    assert [
        row.body for row in parsed_df.filter("is_readable").collect()
    ] == valid_bodies


def test_unreadable_page_is_quarantined_and_fails_its_poll(
    spark, table, reports, tmp_path
):
    # The second poll's last page is intentionally truncated.
    duplicate_series_page = page(body(1, 1, next_page_token="lost"), AS_OF, "good")
    truncated_page = page(body(3)[:30], AS_OF, "bad")
    landing_dir = str(tmp_path / "landing")
    write_landing_pages(
        make_input_df(
            spark,
            PAGES,
            [
                duplicate_series_page,
                duplicate_series_page,
                page(body(2), AS_OF, "bad"),
                truncated_page,
                truncated_page,
            ],
        ),
        landing_dir,
    )
    result = collect_pages(PAGES.scan(spark, landing_dir, "json"), table, reports)

    assert to_tuples(table.scan().select("total_bytes")) == [(1,), (1,)]
    assert to_tuples(result.failed_polls()) == [
        ("bad", parse_utc(AS_OF), 1, UNREADABLE_PAGE_ERROR)
    ]
    quarantined_df = spark.read.parquet(f"{reports}/unreadable_pages").select(
        "page_id", "body"
    )
    assert to_tuples(quarantined_df) == [
        (truncated_page["page_id"], truncated_page["body"])
    ]


@pytest.mark.parametrize("projects", [None, [], "p", [None], ["p", " \t"]])
def test_rejects_missing_or_blank_projects(projects):
    with pytest.raises(ValueError, match="project"):
        RunSettings(projects)


def test_poll_time_must_be_timezone_aware():
    with pytest.raises(ValueError, match="time zone"):
        RunSettings(["p"], datetime(2024, 3, 2))


def test_daily_collection_raises_when_table_is_missing(spark, reports):
    with pytest.raises(MissingTableError):
        run_daily_collection(
            make_input_df(spark, POLLED_SERIES, []),
            RunSettings(["p"], database="absent"),
            reports,
        )


def test_failed_project_sets_exit_code_and_can_be_retried(
    spark, table, reports, caplog
):
    def run_attempt(rows, projects, attempt_number):
        settings = RunSettings(
            projects, database=table.database, attempt=attempt_number
        )
        return run_daily_collection(
            make_input_df(spark, POLLED_SERIES, rows), settings, reports
        )

    caplog.set_level(logging.INFO, "bytetally")
    table.append(make_input_df(spark, HISTORY, [snapshot(None, project="old")]))
    series_rows = [
        series("2024-03-01 13:00", [point(NOON, -1)], "good"),
        series(AS_OF, [point(NOON)], "good"),
        series(AS_OF, [], "quiet"),
    ]
    first_result = run_attempt(
        [*series_rows, series(AS_OF, [point(NOON, -1)], "bad")], [ALL_PROJECTS], 0
    )
    assert first_result.exit_code == 1
    expected_outcomes = [
        ("good", "written", 0, 1),
        ("quiet", "empty", 0, 0),
        ("bad", "failed", 1, 0),
    ]
    assert_same_rows(first_result.outcomes.drop("as_of"), expected_outcomes)
    assert "retrieved 2 records" in caplog.text and "inserted 1 rows" in caplog.text

    retry_result = run_attempt(
        [*series_rows, series(AS_OF, [point(NOON)], "bad")], ["bad"], 1
    )
    assert retry_result.exit_code == 0
    assert "attempt 1" in caplog.text
    assert_same_rows(
        table.scan().select("gcp_project"), [("old",), ("good",), ("bad",)]
    )


def test_poll_time_selects_that_days_poll_and_ignores_stale_polls(
    spark, table, reports
):
    series_rows = [
        series(AS_OF, [point(NOON, 1)]),
        series("2024-03-02 09:00", [point(NOON, 2)]),
        series("2024-02-29 13:00", [point("2024-02-29 12:00", 3)], "lapsed"),
    ]
    settings = RunSettings(["p", "lapsed"], parse_utc(AS_OF), table.database)
    result = run_daily_collection(
        make_input_df(spark, POLLED_SERIES, series_rows), settings, reports
    )
    assert_same_rows(
        result.outcomes,
        [("p", parse_utc(AS_OF), "written", 0, 1), ("lapsed", None, "empty", 0, 0)],
    )
    assert to_tuples(table.scan().select("total_bytes")) == [(1,)]
