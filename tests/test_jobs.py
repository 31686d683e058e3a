"""Tests for the write jobs: stored output, quarantined records and idempotency."""

import math

import pytest

from bytetally.jobs.derived_tables import (
    BucketSketches,
    CostTable,
    CurrentSizes,
    PointHistory,
    WeeklyUsage,
)
from bytetally.jobs.recovery import backfill, catch_up, recovered_table
from bytetally.jobs.writer import (
    append_batches,
    append_new_snapshots,
    append_or_raise,
    compact,
)
from bytetally.operators.pricing import build_price_lookup
from bytetally.operators.reports import build_cost_report
from bytetally.operators.sketches import estimate_active_buckets
from bytetally.operators.validation import InvalidRecordError
from bytetally.plans import catalogue
from bytetally.sources.inputs import (
    ATTEMPTS,
    HISTORY,
    POINTS,
    POLLED_SERIES,
    PRICING,
    STAGED,
)
from tests.compare import assert_same_rows, to_tuples
from tests.faults import stop_before_move
from tests.rows import (
    GIB,
    NAN,
    parse_utc,
    attempt,
    make_daily_snapshots,
    day,
    delivery,
    make_input_df,
    point,
    series,
    sku,
    snapshot,
    staged,
)

OBSERVED_AT = "2025-05-01 01:00"


def sizes(df) -> list[float]:
    return sorted(row.total_bytes / GIB for row in df.collect())


def test_strict_append_writes_nothing_if_any_record_is_invalid(spark, table):
    with pytest.raises(InvalidRecordError):
        append_or_raise(
            make_input_df(
                spark, HISTORY, [snapshot(OBSERVED_AT), snapshot(OBSERVED_AT, -1)]
            ),
            table,
        )
    assert table.scan().isEmpty()
    assert (
        append_or_raise(make_input_df(spark, HISTORY, [snapshot(OBSERVED_AT)]), table)
        == 1
    )


def test_invalid_record_rejects_entire_batch(spark, table, reports):
    records = [
        staged(snapshot(OBSERVED_AT, gib), batch)
        for batch, gib in [(1, 1), (1, 1), (2, 2), (2, -3)]
    ]
    result = append_batches(make_input_df(spark, STAGED, records), table, reports)
    assert result.inserted == 2
    assert sizes(table.scan()) == [1, 1]
    assert to_tuples(result.rejected.select("record_id", "batch_id")) == [
        (records[3]["record_id"], 2)
    ]


def test_append_is_idempotent_and_keeps_duplicates_within_batch(spark, table, reports):
    table.append(
        make_input_df(
            spark,
            HISTORY,
            [
                snapshot(OBSERVED_AT, 1),
                snapshot(OBSERVED_AT, NAN),
                snapshot(OBSERVED_AT, 0.0),
            ],
        )
    )
    batch_gib_pairs = [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 2),
        (3, NAN),
        (3, -0.0),
    ]
    batches_df = make_input_df(
        spark,
        STAGED,
        [staged(snapshot(OBSERVED_AT, gib), batch) for batch, gib in batch_gib_pairs],
    )

    # Apply a single batch first to simulate a run that was interrupted midway.
    assert sizes(
        append_new_snapshots(batches_df.filter("batch_id = 2"), table, reports)
    ) == [1, 2]
    assert sizes(append_new_snapshots(batches_df, table, reports)) == [1]
    assert append_new_snapshots(batches_df, table, reports).isEmpty()
    assert table.scan().count() == 6


def test_negative_zero_is_stored_as_zero(spark, table, reports, tmp_path):
    records_df = make_input_df(spark, STAGED, [staged(snapshot(OBSERVED_AT, -0.0))])
    current_sizes = CurrentSizes(spark, str(tmp_path / "current"))
    appended_df = append_new_snapshots(records_df, table, reports)
    table.append(records_df)
    compact(table)
    current_sizes.build(records_df)
    for stored_df in (appended_df, table.scan(), current_sizes.read()):
        assert math.copysign(1, stored_df.first().total_bytes) == 1


def test_backfill_fills_only_missing_days_and_is_idempotent(spark, table, reports):
    table.append(make_input_df(spark, HISTORY, [snapshot("2025-04-21 23:00", None)]))
    existing_files = set(table.scan().inputFiles())
    points = [
        point("2025-04-21 01:00", 1 * GIB),
        point("2025-04-22 01:00", 2 * GIB),
        point("2025-04-22 02:00", 3 * GIB),
        point("2025-04-22 02:00", 4 * GIB, nanos=1),
        point("2025-04-24 00:00", 5 * GIB),
        point("2025-04-24 01:00", -6 * GIB),
    ]
    points_df = make_input_df(spark, POINTS, map(delivery, points))

    backfilled_df = backfill(points_df, table, reports).select("total_bytes", "run_at")
    assert_same_rows(
        backfilled_df,
        [
            (3 * GIB, parse_utc("2025-04-22 02:00")),
            (4 * GIB, parse_utc("2025-04-23 02:00")),
        ],
    )
    assert sizes(spark.read.parquet(f"{reports}/quarantine")) == [-6]
    assert backfill(points_df, table, reports).isEmpty()
    assert table.scan().count() == 3
    assert existing_files < set(table.scan().inputFiles())


def test_catch_up_recovers_failed_runs_and_returns_unrecoverable_runs(
    spark, reports, tmp_path
):
    attempts = [
        attempt("2025-04-22 02:00", None),
        attempt("2025-04-23 02:00", 1),
        attempt("2025-04-23 02:00", 0, number=1),
        attempt("2025-04-22 02:00", 1, project="silent"),
    ]
    attempts_df = make_input_df(spark, ATTEMPTS, attempts)
    recovered = recovered_table(spark, str(tmp_path / "recovered"))
    deliveries = [
        delivery(point("2025-04-21 12:00", GIB)),
        delivery(point("2025-04-22 12:00", 2 * GIB)),
    ]

    for _ in range(2):
        unrecoverable_df = catch_up(
            attempts_df, make_input_df(spark, POINTS, deliveries), recovered, reports
        )
        assert to_tuples(unrecoverable_df) == [
            ("silent", parse_utc("2025-04-22 02:00"))
        ]
        assert sizes(recovered.read()) == [1]

    catch_up(
        attempts_df,
        make_input_df(spark, POINTS, [delivery(point("2025-04-22 02:00", 3 * GIB))]),
        recovered,
        reports,
    )
    assert sizes(recovered.read()) == [3]


def test_current_sizes_do_not_depend_on_batching_or_restarts(spark, reports, tmp_path):
    current_sizes = CurrentSizes(spark, str(tmp_path / "current"))
    current_sizes.build(
        make_input_df(
            spark,
            HISTORY,
            [
                snapshot(OBSERVED_AT, 5, name)
                for name in ("late", "same", "newer", "larger")
            ],
        )
    )
    first_batch = [
        snapshot("2025-04-01", 9, "late"),
        snapshot(OBSERVED_AT, 5, "same"),
        snapshot(OBSERVED_AT, 1, "new"),
        snapshot(None),
    ]
    second_batch = [
        snapshot("2025-05-02", 1, "newer"),
        snapshot(OBSERVED_AT, 6, "larger"),
        snapshot(OBSERVED_AT, 2, "new"),
    ]

    current_sizes.merge(make_input_df(spark, HISTORY, first_batch), reports)
    assert spark.read.parquet(f"{reports}/quarantine").count() == 1
    with stop_before_move("_current"):
        current_sizes.merge(make_input_df(spark, HISTORY, second_batch), reports)
    for records in (second_batch, first_batch + second_batch):
        current_sizes.merge(make_input_df(spark, HISTORY, records), reports)
        assert {
            row.bucket_name: (row.total_bytes / GIB, row.merge_result)
            for row in current_sizes.read().collect()
        } == {
            "late": (5, "unchanged"),
            "same": (5, "unchanged"),
            "newer": (1, "updated"),
            "larger": (6, "updated"),
            "new": (2, "inserted"),
        }


@pytest.mark.parametrize(
    ("step", "skip"),
    [("_rewrite", 0), ("observation_date=", 1), ("_old/", 2), ("_replaced", 0)],
)
def test_compaction_writes_one_file_per_partition_and_recovers_from_interruption(
    spark, table, step, skip
):
    pricing_df = make_input_df(spark, PRICING, [sku("Standard Storage")])
    for _ in range(3):
        table.append(
            make_input_df(
                spark,
                HISTORY,
                [*make_daily_snapshots("2025-03-01", [1, 2]), snapshot(None, 3)],
            )
        )
    expected_report = to_tuples(build_cost_report(table.scan(), pricing_df))

    with stop_before_move(step, skip):
        compact(table)
    spark.catalog.refreshTable(table.name)
    assert to_tuples(build_cost_report(table.scan(), pricing_df)) == expected_report
    table.append(
        make_input_df(
            spark, HISTORY, [snapshot("2025-03-01", 1), snapshot("2025-03-01", 0.5)]
        )
    )
    compact(table)

    counts_df = table.scan_counted().select("total_bytes", "copies")
    assert_same_rows(counts_df, [(GIB / 2, 1), (GIB, 4), (2 * GIB, 3), (3 * GIB, 3)])
    assert table.scan().count() == 4 and len(table.scan().inputFiles()) == 3


def test_partial_compaction_preserves_other_partitions_and_append_idempotency(
    spark, table, reports
):
    duplicates_df = make_input_df(
        spark, STAGED, map(staged, make_daily_snapshots("2025-03-01", [1, 2]) * 2)
    )
    append_new_snapshots(duplicates_df, table, reports)
    untouched_files = table.scan(first_day=day("2025-03-02")).inputFiles()
    compact(table, [day("2025-03-01"), day("2020-01-01")])

    assert sizes(table.scan()) == [1, 2, 2]
    assert table.scan(first_day=day("2025-03-02")).inputFiles() == untouched_files
    assert append_new_snapshots(duplicates_df, table, reports).isEmpty()


def test_missing_labels_are_filled_only_when_nearby_rows_agree(spark, plan, tmp_path):
    history = [
        snapshot("2025-04-01", 1, region="NORTH1", storage_class="STANDARD"),
        snapshot(
            "2025-04-02",
            2,
            project="unknown",
            region="UNKNOWN",
            storage_class="ARCHIVE",
        ),
        snapshot(
            "2025-04-04 23:59", 3, project=" ", region=None, storage_class="unknown"
        ),
        snapshot("2025-04-05", 4, project=None, region="", storage_class=None),
        snapshot(None, 5, project=None),
        snapshot("2025-04-01", 6, "unknown", region="É "),
        snapshot("2025-04-01", 7, "unknown", project=""),
    ]
    repaired_df = plan(
        "repair_snapshot_history", history=history, work_dir=str(tmp_path / "work")
    )
    assert to_tuples(
        repaired_df.orderBy("total_bytes").drop(
            "observed_at", "bucket_name", "total_bytes"
        )
    ) == [
        ("north1", "p", "REGIONAL", ("region", "storage_class"), True),
        ("north1", "p", "ARCHIVE", ("gcp_project", "region"), True),
        ("north1", "p", "unknown", ("gcp_project", "region"), True),
        ("", None, "ARCHIVE", ("storage_class",), False),
        ("north1", None, "REGIONAL", (), False),
        ("É ", "p", "REGIONAL", (), True),
        ("north1", "", "REGIONAL", (), False),
    ]
    assert sizes(
        spark.read.parquet(str(tmp_path / "work/reports/quarantine")).filter(
            "size(errors) > 0"
        )
    ) == [4, 5, 7]


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, table, reports, tmp_path
):
    prices_df = build_price_lookup(
        make_input_df(spark, PRICING, [sku("Standard Storage", tiers=[2.0])])
    )
    table.append(
        make_input_df(spark, HISTORY, make_daily_snapshots("2025-03-01", [1, 2]))
    )
    cost_table = CostTable(spark, str(tmp_path / "costs"))
    cost_table.build(table.scan(), prices_df)
    untouched_files = cost_table.read([day("2025-03-01")]).inputFiles()

    records_df = make_input_df(
        spark, STAGED, map(staged, make_daily_snapshots("2025-03-01", [-1, 5, 6]))
    )
    with stop_before_move("_current"):
        cost_table.refresh(records_df, table, prices_df, reports)
    cost_table.refresh(records_df, table, prices_df, reports)

    assert_same_rows(
        cost_table.read().select("monthly_cost_usd", "refreshed"),
        [(2.0, False), (10.0, True), (12.0, True)],
    )
    assert cost_table.read([day("2025-03-01")]).inputFiles() == untouched_files
    assert sizes(table.scan()) == [1, 2, 5, 6]


def test_rollup_overwrites_recomputed_weeks_and_keeps_older_weeks(spark, tmp_path):
    weekly_usage = WeeklyUsage(spark, str(tmp_path))
    weekly_usage.roll_up(
        make_input_df(spark, HISTORY, make_daily_snapshots("2025-03-02", [1, 2]))
    )
    weekly_usage.roll_up(
        make_input_df(
            spark, HISTORY, make_daily_snapshots("2025-03-02", [9, 2, None, 4])
        ),
        since=day("2025-03-05"),
    )
    assert_same_rows(
        weekly_usage.read().select(
            "week_start", "observed_days", "first_gib", "last_gib"
        ),
        [(day("2025-02-24"), 1, 1.0, 1.0), (day("2025-03-03"), 2, 2.0, 4.0)],
    )


def test_point_history_merges_overlapping_polls_idempotently(spark, tmp_path):
    point_history = PointHistory(spark, str(tmp_path))
    point_history.build(
        make_input_df(
            spark, POLLED_SERIES, [series("2025-05-02", [point(OBSERVED_AT, 1)])]
        )
    )
    later_poll_df = make_input_df(
        spark,
        POLLED_SERIES,
        [series("2025-05-03", [point("2025-05-02", 3), point(OBSERVED_AT, 2)])],
    )
    for _ in range(2):
        point_history.add_polls(later_poll_df, load_number=1)
    assert_same_rows(
        point_history.read().select("total_bytes", "copies", "first_polled_at"),
        [(2.0, 2, parse_utc("2025-05-02")), (3.0, 1, parse_utc("2025-05-03"))],
    )


def test_bucket_sketches_handle_late_and_duplicate_snapshots(spark, tmp_path):
    sketches = BucketSketches(spark, str(tmp_path))
    initial_snapshots = [
        snapshot("2025-03-01", bucket="a"),
        snapshot("2025-03-30", bucket="b"),
        snapshot("2025-03-31", bucket="b"),
    ]
    sketches.add(make_input_df(spark, HISTORY, initial_snapshots))
    sketches.add(
        make_input_df(
            spark,
            HISTORY,
            [*initial_snapshots, snapshot("2025-03-01", bucket="a", project="q")],
        )
    )
    assert_same_rows(
        estimate_active_buckets(sketches.read()).drop("region"),
        [
            (day("2025-03-01"), 2, 2),
            (day("2025-03-30"), 1, 3),
            (day("2025-03-31"), 1, 1),
        ],
    )


@pytest.mark.parametrize("name", ["append_retry_safe", "backfill_missing_snapshots"])
def test_append_plan_adds_no_rows_on_rerun(spark, data_dirs, tmp_path, name):
    first_run_df, second_run_df = (
        catalogue()[name](spark, data_dirs["awkward"], work_dir=str(tmp_path))
        for _ in range(2)
    )
    assert not first_run_df.isEmpty() and second_run_df.isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "catch_up_failed_runs",
        "flatten_series_points",
        "price_history_intervals",
        "refresh_cost_table",
        "upsert_current_sizes",
    ],
)
def test_table_maintenance_plan_is_idempotent(spark, data_dirs, tmp_path, name):
    first_run_df, second_run_df = (
        catalogue()[name](spark, data_dirs["awkward"], work_dir=str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_run_df, first_run_df)
