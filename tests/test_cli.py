"""Tests for the command-line interface."""

import json

import pytest

from bytetally import cli
from bytetally.sources.inputs import HISTORY, PAGES, POLLED_SERIES, PRICING
from bytetally.sources.json_files import write_landing_pages
from bytetally.sources.scratch import new_run_id
from tests.compare import assert_same_rows
from tests.rows import (
    GIB,
    make_daily_snapshots,
    make_input_df,
    labels,
    append_input_rows,
    page,
    point,
    series,
    sku,
    snapshot,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_setup_collect_and_report(spark, run, tmp_path, reports, capsys):
    def make_table_options():
        # Use a new database name on each call to simulate a new session without a metastore.
        return (
            "--database",
            f"test_{new_run_id()}",
            "--location",
            tmp_path / "warehouse",
        )

    def run_collect(*projects):
        path_options = (
            "--series",
            POLLED_SERIES.path_in(tmp_path),
            "--report-dir",
            reports,
        )
        return run(
            "collect",
            *make_table_options(),
            *path_options,
            *(f"--project={project}" for project in projects),
        )

    for project, size in [("good", 4 * GIB), ("bad", -1)]:
        append_input_rows(
            tmp_path,
            POLLED_SERIES,
            [series("2025-05-02", [point("2025-05-01 12:00", size)], project)],
        )
    append_input_rows(tmp_path, PRICING, [sku("Standard Storage", tiers=[0.5])])

    assert run_collect("good") == 1
    assert run("setup", *make_table_options()) == 0
    assert run_collect() == run_collect(" ") == run_collect("bad") == 1
    assert run_collect("good") == 0

    output_dir = tmp_path / "cost"
    assert (
        run(
            "cost",
            *make_table_options(),
            "--pricing",
            PRICING.path_in(tmp_path),
            "--by-bucket",
            "--output",
            output_dir,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select("bucket_name", "monthly_cost_usd"),
        [("b", 2.0)],
    )
    assert (
        run(
            "usage",
            "latest-per-bucket",
            *make_table_options(),
            "--first-day",
            "2025-05-01",
        )
        == 0
    )
    assert "good" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("period", "gib"), [([], 3.0), (["--last-day", "2025-03-02"], 1.0)]
)
def test_latest_report_uses_latest_day_in_date_range(
    spark, run, table, tmp_path, period, gib
):
    table.append(
        make_input_df(
            spark,
            HISTORY,
            [*make_daily_snapshots("2025-03-01", [1, None, 3]), snapshot(None)],
        )
    )
    assert (
        run(
            "usage",
            "latest",
            "--database",
            table.database,
            *period,
            "--output",
            tmp_path / "latest",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "latest")).select("total_gb"), [(gib,)]
    )


def test_collect_pages_fails_on_malformed_page_but_writes_other_polls(
    spark, run, table, tmp_path, reports
):
    body = json.dumps({"time_series": [labels() | {"points": [point("2025-05-02")]}]})
    # The second body is intentionally truncated.
    pages = [page(body, "2025-05-02"), page(body[:-1], "2025-05-02", "other")]
    write_landing_pages(make_input_df(spark, PAGES, pages), str(tmp_path / "pages"))
    options = (
        "--database",
        table.database,
        "--pages",
        tmp_path / "pages",
        "--report-dir",
        reports,
    )
    assert run("collect-pages", *options) == 1
    assert table.scan().count() == 1


def test_follow_collects_each_poll_once(run, table, tmp_path):
    append_input_rows(
        tmp_path, POLLED_SERIES, [series("2025-05-02", [point("2025-05-02")])]
    )
    path_options = (
        "--series",
        POLLED_SERIES.path_in(tmp_path),
        "--state-dir",
        tmp_path / "state",
    )
    for _ in range(2):
        assert run("follow", "--database", table.database, *path_options) == 0
    assert table.scan().count() == 1


def test_run_accepts_list_and_timestamp_options(spark, run, tmp_path):
    append_input_rows(tmp_path, HISTORY, [snapshot("2025-05-01")])
    append_input_rows(
        tmp_path,
        POLLED_SERIES,
        [series("2025-05-02", [point("2025-05-02")], project) for project in "pqr"],
    )
    options = (
        "--projects",
        "p",
        "q",
        "--poll-time",
        "2025-05-02T03:00+02:00",
        "--table",
        "sizes",
    )
    assert (
        run(
            "run",
            "daily_collection_run",
            "--data-dir",
            tmp_path,
            *options,
            "--output",
            tmp_path / "outcomes",
        )
        == 0
    )
    outcomes_df = spark.read.parquet(str(tmp_path / "outcomes"))
    assert_same_rows(
        outcomes_df.select("poll_project", "rows_in_table"), [("p", 2), ("q", 1)]
    )


def test_run_accepts_plan_parameters_as_options(spark, run, tmp_path):
    append_input_rows(
        tmp_path, HISTORY, make_daily_snapshots("2025-03-01", [1, None, None, None, 2])
    )
    options = (
        "--data-dir",
        tmp_path,
        "--longest-carry",
        1,
        "--output",
        tmp_path / "filled",
        "--format",
        "json",
    )
    assert run("run", "gap_filled_daily_sizes", *options) == 0
    assert spark.read.json(str(tmp_path / "filled")).count() == 3
    assert run("run", "gap_filled_daily_sizes", *options) == 1


def test_run_writes_output_and_exits_nonzero_when_a_project_fails(spark, run, tmp_path):
    append_input_rows(tmp_path, HISTORY, [])
    append_input_rows(
        tmp_path,
        POLLED_SERIES,
        [
            series("2025-05-02", [point("2025-05-02", size)], f"p{size}")
            for size in (1, -1)
        ],
    )
    assert (
        run(
            "run",
            "daily_collection_run",
            "--data-dir",
            tmp_path,
            "--output",
            tmp_path / "outcomes",
        )
        == 1
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "outcomes")).select("outcome"),
        [("written",), ("failed",)],
    )


def test_compact_accepts_date_range(spark, run, table):
    table.append(
        make_input_df(spark, HISTORY, make_daily_snapshots("2025-03-01", [1, 2]) * 2)
    )
    assert run("compact", "--database", table.database, "--last-day", "2025-03-01") == 0
    assert table.scan().count() == 3
