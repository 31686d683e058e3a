"""Tests that streaming jobs match the batch result regardless of input order, batching and restarts."""

import logging
import os
from contextlib import contextmanager
from pathlib import Path
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from bytetally.jobs.merge import MergeOnReadTable
from bytetally.plans import catalogue
from bytetally.plans.cost import price_lookup
from bytetally.plans.status import run_status
from bytetally.schemas import COUNT_METRIC
from bytetally.sources.inputs import PAGES, POINTS, POLLED_SERIES, PRICING, STAGED
from bytetally.streaming.alerts import SizeJumpAlertsJob
from bytetally.streaming.collector import IncrementalCollector
from bytetally.streaming.cost import DailyCostJob, ProjectTotalsJob
from bytetally.streaming.health import CollectorHealthJob
from bytetally.streaming.readings import DeduplicateReadingsJob, MeanObjectSizeJob
from bytetally.streaming.windows import ReportingSessionsJob, SlidingSizeStatsJob
from tests.awkward_tables import EdgeCaseTables
from tests.compare import assert_same_rows, to_tuples, run_reference_sql
from tests.faults import stop_before_move
from tests.rows import (
    GIB,
    parse_utc,
    day,
    delivery,
    append_input_rows,
    point,
    series,
    snapshot,
    staged,
)


@contextmanager
def stop_before_checkpoint(job_class):
    """Inject and expect a failure after a micro-batch is written but before it is committed to the checkpoint."""
    original_apply = job_class.apply

    def failing_apply(job, batch, batch_id):
        original_apply(job, batch, batch_id)
        raise OSError("stopped on purpose")

    with mock.patch.object(job_class, "apply", failing_apply), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def split_into_three_batches(source, tables: EdgeCaseTables) -> list[list[dict]]:
    """Generate random input rows in three batches, keeping all rows of a poll in the same batch."""
    if source is POLLED_SERIES:
        polled = [tables.series() for _ in range(400)]
        return [
            [
                row
                for row in polled
                if Random(str(row["as_of"])).randrange(3) == batch_index
            ]
            for batch_index in range(3)
        ]
    rows = (
        tables.staged(tables.history())
        if source is STAGED
        else [tables.delivery() for _ in range(900)]
    )
    return [rows[batch_index::3] for batch_index in range(3)]


@pytest.mark.parametrize(
    ("name", "job_class", "kind", "last_step"),
    [
        (
            "collect_incremental",
            IncrementalCollector,
            POLLED_SERIES,
            "observation_date=2025-03-10",
        ),
        (
            "stream_collector_health",
            CollectorHealthJob,
            POLLED_SERIES,
            "health/_current",
        ),
        ("stream_clean_readings", DeduplicateReadingsJob, POINTS, "readings/_current"),
        ("stream_daily_cost", DailyCostJob, STAGED, "daily_cost/_current"),
        ("stream_project_totals", ProjectTotalsJob, POINTS, "projects/_current"),
        ("stream_sliding_size_stats", SlidingSizeStatsJob, POINTS, "windows/_current"),
        ("stream_size_jump_alerts", SizeJumpAlertsJob, POINTS, "alerts/_current"),
        (
            "stream_reporting_sessions",
            ReportingSessionsJob,
            POINTS,
            "sessions/_current",
        ),
        ("stream_mean_object_size", MeanObjectSizeJob, POINTS, "pairs/_current"),
    ],
)
def test_output_is_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch, name, job_class, kind, last_step
):
    monkeypatch.setattr(MergeOnReadTable, "max_appends", 1)
    data_dir = tmp_path / "data"
    tables = EdgeCaseTables(seed=2)
    append_input_rows(data_dir, PRICING, tables.pricing())
    append_input_rows(data_dir, PAGES, [])
    first_batch, second_batch, third_batch = split_into_three_batches(kind, tables)

    def run_plan():
        return catalogue()[name](spark, str(data_dir), work_dir=str(tmp_path / "state"))

    append_input_rows(data_dir, kind, first_batch)
    run_plan()
    append_input_rows(data_dir, kind, second_batch)
    with stop_before_move(last_step):
        run_plan()
    with stop_before_checkpoint(job_class):
        run_plan()
    append_input_rows(data_dir, kind, third_batch)
    expected = run_reference_sql(str(data_dir), name)
    assert_same_rows(run_plan(), expected)

    append_input_rows(data_dir, kind, [])
    assert_same_rows(run_plan(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "stream_clean_readings",
        "stream_daily_cost",
        "stream_mean_object_size",
        "stream_project_totals",
        "stream_size_jump_alerts",
    ],
)
def test_single_point_batch_writes_few_rows_regardless_of_state_size(
    plan, tmp_path, name
):
    def run_and_count_stored_rows(readings: list[tuple[str, int, float]]) -> int:
        points = [
            delivery(point(timestamp, gib * GIB), project=f"p{n}")
            for timestamp, n, gib in readings
        ]
        records = [
            staged(snapshot(timestamp, gib, project=f"p{n}"))
            for timestamp, n, gib in readings
        ]
        plan(
            name,
            points=points,
            staged=records,
            pricing=[],
            work_dir=str(tmp_path / "state"),
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "state").rglob("part-*.parquet")
        )

    initial_count = run_and_count_stored_rows(
        [("2025-04-01 01:00", n, 1) for n in range(300)]
    )
    assert (
        1
        <= run_and_count_stored_rows([("2025-04-01 02:00", 7, 9)]) - initial_count
        <= 3
    )


def run_stream_job(spark, job, data_dir: Path, *readings: tuple[str, float]):
    append_input_rows(
        data_dir,
        POINTS,
        [delivery(point(timestamp, gib * GIB)) for timestamp, gib in readings],
    )
    return job.catch_up(POINTS.stream(spark, str(data_dir)))


def test_late_or_revised_readings_add_update_and_retract_alerts(spark, tmp_path):
    job = SizeJumpAlertsJob(spark, str(tmp_path / "state"))

    def run_and_collect_alerts(*readings):
        alerts = run_stream_job(spark, job, tmp_path, *readings).collect()
        return sorted(
            (row.previous_bytes / GIB, row.total_bytes / GIB, row.direction)
            for row in alerts
        )

    assert run_and_collect_alerts(("2020-01-01", 10)) == []
    oldest_partition_dirs = job.links.folders([day("2020-01-01")])
    assert run_and_collect_alerts(("2025-04-10", 15)) == [(10, 15, "up")]
    assert run_and_collect_alerts(("2025-04-01", 12)) == []
    assert run_and_collect_alerts(("2025-04-01", 40)) == [
        (10, 40, "up"),
        (40, 15, "down"),
    ]
    assert job.links.folders([day("2020-01-01")]) == oldest_partition_dirs


def test_late_point_merges_sessions_without_rewriting_old_partitions(spark, tmp_path):
    job = ReportingSessionsJob(spark, str(tmp_path / "state"))
    times = ("2025-01-01", "2025-04-01", "2025-04-03", "2025-04-04 00:00:01")
    assert (
        run_stream_job(
            spark, job, tmp_path, *((timestamp, 1) for timestamp in times)
        ).count()
        == 4
    )
    oldest_partition_dirs = job.sessions.folders([day("2025-01-01")])

    assert_same_rows(
        run_stream_job(spark, job, tmp_path, ("2025-04-02", 1)).select(
            "session_start", "session_end", "point_count"
        ),
        [
            (parse_utc(times[0]), parse_utc(times[0]), 1),
            (parse_utc(times[1]), parse_utc(times[2]), 3),
            (parse_utc(times[3]), parse_utc(times[3]), 1),
        ],
    )
    assert job.sessions.folders([day("2025-01-01")]) == oldest_partition_dirs


def test_backlog_is_processed_in_multiple_batches_without_skipping_old_files(
    spark, tmp_path
):
    job = DeduplicateReadingsJob(spark, str(tmp_path / "state"))
    landing_dir = POINTS.path_in(str(tmp_path))
    run_stream_job(spark, job, tmp_path, ("2025-04-01", 1))
    backlog_dir = Path(landing_dir) / "restored"
    for gib in (3, 2):
        append_input_rows(
            backlog_dir, POINTS, [delivery(point("2025-04-01", gib * GIB))]
        )
    for file in backlog_dir.rglob("part-*"):
        os.utime(file, (1e9, 1e9))

    query = job.start(POINTS.follow(spark, landing_dir, max_batch_bytes=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert to_tuples(job.result().select("total_bytes")) == [(3 * GIB,)]


def test_running_stream_ingests_new_files(spark, tmp_path):
    append_input_rows(
        tmp_path,
        POINTS,
        [delivery(point("2025-04-01", objects=4), metric=COUNT_METRIC)],
    )
    job = MeanObjectSizeJob(spark, str(tmp_path / "state"))
    query = job.start(POINTS.stream(spark, str(tmp_path)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().isEmpty()
        append_input_rows(tmp_path, POINTS, [delivery(point("2025-04-01", 10.0))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(job.result().select("object_count", "mean_object_bytes")) == [
        (4, 2.5)
    ]


def test_invalid_records_are_quarantined_once(spark, tmp_path):
    append_input_rows(tmp_path, PRICING, [])
    append_input_rows(
        tmp_path,
        STAGED,
        [staged(snapshot("2025-05-01")), staged(snapshot("2025-05-01", -1))],
    )
    job = DailyCostJob(price_lookup(spark, str(tmp_path)), str(tmp_path / "state"))
    with stop_before_checkpoint(DailyCostJob):
        job.catch_up(STAGED.stream(spark, str(tmp_path)))

    assert to_tuples(
        job.catch_up(STAGED.stream(spark, str(tmp_path))).select("record_count")
    ) == [(1,)]
    assert to_tuples(job.quarantined().select("errors")) == [
        (("totalBytes cannot be negative",),)
    ]


def test_collector_reports_failed_poll_and_continues(spark, table, tmp_path, caplog):
    caplog.set_level(logging.INFO, "bytetally")
    job = IncrementalCollector(table, str(tmp_path / "state"))
    for as_of, size in [("2025-05-02", -1.0), ("2019-05-02", 2.0)]:
        append_input_rows(
            tmp_path, POLLED_SERIES, [series(as_of, [point(as_of, size)])]
        )
        job.catch_up(POLLED_SERIES.stream(spark, str(tmp_path)))

    assert to_tuples(job.failed_polls()) == [
        ("p", parse_utc("2025-05-02"), 1, "totalBytes cannot be negative")
    ]
    assert to_tuples(table.scan().select("total_bytes")) == [(2.0,)]
    assert job.exit_code == 1
    assert (
        "poll of p at 2025-05-02T00:00:00Z failed and writes nothing: totalBytes cannot be negative"
        in caplog.text
    )
    assert "retrieved 1 records, inserted 0 rows" in caplog.text
    assert "retrieved 1 records, inserted 1 rows" in caplog.text


def test_late_successful_poll_reduces_consecutive_failure_count(plan, tmp_path):
    def run_health_job(*polls):
        polled = [
            series(as_of, [] if size is None else [point(as_of, size)], project)
            for project, as_of, size in polls
        ]
        with run_status() as status:
            health = plan(
                "stream_collector_health",
                polled_series=polled,
                work_dir=str(tmp_path / "state"),
            )
        return health, status.exit_code

    fresh_time = parse_utc("2025-05-15")
    stale_time = parse_utc("2025-05-14 23:59:59")
    error = "totalBytes cannot be negative"
    assert (
        run_health_job(
            ("p", "2025-05-10", -1),
            ("p", "2025-05-12", -1),
            ("q", "2025-05-12", -1),
            ("r", stale_time, 1),
        )[1]
        == 1
    )
    health, exit_code = run_health_job(
        ("p", "2025-05-11", 1), ("q", fresh_time, None), ("s", fresh_time, 1)
    )
    assert exit_code == 0
    assert_same_rows(
        health,
        [
            (
                "p",
                3,
                3,
                1,
                parse_utc("2025-05-12"),
                parse_utc("2025-05-11"),
                1,
                parse_utc("2025-05-12"),
                error,
                "failing",
            ),
            ("q", 2, 1, 0, fresh_time, fresh_time, 0, None, error, "no_metrics"),
            ("r", 1, 1, 1, stale_time, stale_time, 0, None, None, "silent"),
            ("s", 1, 1, 1, fresh_time, fresh_time, 0, None, None, "ok"),
        ],
    )
