"""Tests for usage analyses and feed aggregations on small inputs with hand-computed expected results."""

from collections import Counter
from random import Random

from pyspark.sql.functions import spark_partition_id

from bytetally.operators import points
from bytetally.schemas import COUNT_METRIC
from bytetally.sources.inputs import POINTS
from tests.compare import assert_same_rows, to_tuples
from tests.physical import settings
from tests.rows import (
    GIB,
    HOUR,
    NAN,
    parse_utc,
    make_daily_snapshots,
    day,
    delivery,
    make_input_df,
    point,
    sku,
    snapshot,
)

PRICES = [sku("Standard Storage", tiers=[2.0])]


def april_day(day_of_month: int):
    return day(f"2025-04-{day_of_month:02}")


def make_usage_row(timestamp: str, gib: float, received="2025-05-01", **labels) -> dict:
    return delivery(point(timestamp, gib * GIB), received, **labels)


def test_series_key_uses_all_labels_regardless_of_order(plan):
    def make_labelled_row(measurement: dict, labels: dict | None) -> dict:
        return delivery(measurement) | {"resource": {"labels": labels}}

    timestamp = "2025-04-01"
    feed = [
        make_labelled_row(
            point(timestamp, 9, nanos=1), {"bucket_name": "a", "location": "x"}
        ),
        make_labelled_row(
            point(timestamp, 1, nanos=2), {"location": "x", "bucket_name": "a"}
        ),
        make_labelled_row(
            point(timestamp, 1), {"bucket_name": "a", "location": "x", "unstored": "y"}
        ),
        make_labelled_row(point(timestamp, NAN), None),
        make_labelled_row(point(timestamp, 5), {}),
        make_labelled_row(point(None, None), {"bucket_name": "unset"}),
        delivery(point("2025-04-09"), metric=COUNT_METRIC),
    ]
    assert_same_rows(
        plan("latest_point_per_series", points=feed).select(
            "observed_at", "region", "bucket_name", "total_bytes"
        ),
        [
            *[(parse_utc(timestamp), "x", "a", 1.0)] * 2,
            (parse_utc(timestamp), "unknown", "unknown", NAN),
            (parse_utc("1970-01-01"), "unknown", "unset", 0.0),
        ],
    )


def test_size_changes_use_exact_7_and_30_day_lookbacks(plan):
    sizes = {"2025-03-01": 1, "2025-03-08": 3, "2025-03-30": 8, "2025-03-31": 4}
    history = [snapshot(*size) for size in sizes.items()] + [
        snapshot("2025-03-31", 6, storage_class="ARCHIVE")
    ]
    assert_same_rows(
        plan("bucket_size_changes", history=history * 2).drop(
            "gcp_project", "bucket_name"
        ),
        [
            (day("2025-03-01"), 1.0, None, None, None, 1.0),
            (day("2025-03-08"), 3.0, day("2025-03-01"), 2.0, 2.0, 2.0),
            (day("2025-03-30"), 8.0, day("2025-03-08"), 5.0, None, 4.0),
            (day("2025-03-31"), 10.0, day("2025-03-30"), 2.0, None, 7.0),
        ],
    )


def test_class_mix_merges_standard_aliases_and_separates_unrecognized_classes(plan):
    sizes = {
        "REGIONAL": 1,
        "STANDARD": 2,
        "MULTI_REGIONAL": 4,
        "NEARLINE": 3,
        "ARCHIVE": 2,
        "archive": 8,
    }
    history = [
        snapshot("2025-04-01", gib, storage_class=name) for name, gib in sizes.items()
    ]
    assert_same_rows(
        plan("storage_class_mix", history=[*history, snapshot("2025-04-02", 0)]),
        [
            (april_day(1), "p", 3.0, 4.0, 3.0, 0.0, 2.0, 8.0, 20.0, 0.25),
            (april_day(2), "p", *[0.0] * 7, None),
        ],
    )


def test_bucket_churn_distinguishes_gaps_from_permanent_removal(plan):
    history = make_daily_snapshots("2025-04-01", [1, -1, 1]) + make_daily_snapshots(
        "2025-04-01", [1, None, 1], bucket="back"
    )
    history += [
        snapshot("2025-04-01", project="gone"),
        snapshot("2025-04-03", None, "new"),
        snapshot("2025-04-09", 1, None),
    ]
    assert_same_rows(
        plan("bucket_turnover", history=history),
        [
            (april_day(1), 3, 3, 0, 0, 0),
            (april_day(2), 1, 0, 0, 2, 1),
            (april_day(3), 3, 1, 1, 0, 0),
        ],
    )


def test_unchanged_size_period_spans_missing_days_but_restarts_when_size_reverts(plan):
    history = make_daily_snapshots(
        "2025-04-01", [0, 0, None, 0, 1 / GIB, 1 / GIB, 0, 0, 0]
    )
    periods = plan("unchanged_size_periods", history=history, min_observed_days=3)
    assert_same_rows(
        periods.select(periods.columns[4:]),
        [
            (april_day(1), april_day(4), 3, 0.0, False),
            (april_day(7), april_day(9), 3, 0.0, True),
        ],
    )


def test_class_transitions_target_colder_classes_and_break_ties_by_warmer_class(plan):
    sizes = {
        "STANDARD": [9, 4, 20, 1],
        "REGIONAL": [9, 4, 4, 4],
        "COLDLINE": [0, 3, 0, 0],
        "ARCHIVE": [0, 3, None, 30],
    }
    history = [
        row
        for name, values in sizes.items()
        for row in make_daily_snapshots("2025-04-01", values, storage_class=name)
    ]
    assert_same_rows(
        plan("class_transitions", history=history),
        [("p", "b", "north1", april_day(2), "STANDARD", "COLDLINE", 3.0)],
    )


def test_size_anomaly_must_strictly_exceed_both_thresholds(plan):
    flat, noisy = [100] * 14, [90, 110] * 7
    sizes_by_bucket = {
        "on share": flat + [125],
        "past share": flat + [74],
        "on spread": noisy + [160],
        "past spread": noisy + [161],
    }
    sizes_by_bucket["too young"] = flat[1:] + [900]
    history = [
        row
        for name, sizes in sizes_by_bucket.items()
        for row in make_daily_snapshots("2025-04-01", sizes, bucket=name)
    ]
    assert_same_rows(
        plan("size_anomalies", history=history).drop("gcp_project"),
        [
            ("past share", april_day(15), 74.0, 100.0, 0.0, "down"),
            ("past spread", april_day(15), 161.0, 100.0, 10.0, "up"),
        ],
    )


def test_growth_trend_fits_on_calendar_days_and_clamps_projection_at_zero(plan):
    sizes_by_bucket = {
        "gap": [0, 2, 4, None, 8, 10, 12, 14],
        "falling": [7, 6, 5, 4, 3, 2, 1],
        "step": [0] * 6 + [7],
        "young": [1] * 6,
    }
    history = [
        row
        for name, sizes in sizes_by_bucket.items()
        for row in make_daily_snapshots("2025-04-01", sizes, bucket=name)
    ]
    assert_same_rows(
        plan("bucket_growth_trend", history=history).drop("gcp_project"),
        [
            ("gap", 7, april_day(8), 2.0, 1.0, 74.0),
            ("falling", 7, april_day(7), -1.0, 1.0, 0.0),
            ("step", 7, april_day(7), 0.75, 0.375, 25.75),
        ],
    )


def test_fractional_size_sums_across_classes_are_independent_of_row_order(plan):
    history = []
    for i in range(20):
        for name, gib in {
            "REGIONAL": 0.1,
            "NEARLINE": 0.2,
            "ARCHIVE": 0.3 + i / 1_000,
        }.items():
            history += make_daily_snapshots(
                "2025-03-01", [gib] * 10, bucket=f"from{i}", storage_class=name
            )
            history += make_daily_snapshots(
                "2025-03-11", [gib] * 50, bucket=f"to{i}", storage_class=name
            )
    Random(1).shuffle(history)

    trends = plan("bucket_growth_trend", history=history)
    assert (
        to_tuples(trends.select("slope_gib_per_day", "r_squared")) == [(0.0, None)] * 40
    )
    assert (
        to_tuples(plan("idle_bucket_prediction").select("stayed_idle"))
        == [(True,)] * 20
    )
    assert plan("bucket_move_chains").count() == 40


def test_time_weighted_usage_forward_fills_readings_for_at_most_one_day(plan):
    feed = [make_usage_row("2025-04-01 18:00", gib) for gib in (2, 1, 2)] + [
        make_usage_row("2025-04-01 20:30", 4)
    ]
    feed += [
        make_usage_row("2025-04-02 06:00", 1),
        make_usage_row("2025-04-05", 3),
        make_usage_row("2025-04-05", 1, storage_type="noncurrent"),
    ]
    assert_same_rows(
        plan("time_weighted_usage", points=feed).select(
            "usage_date", "gib_hours", "series_hours"
        ),
        [
            (april_day(1), 19.0, 6.0),
            (april_day(2), 42.0, 24.0),
            (april_day(3), 6.0, 6.0),
            (april_day(5), 96.0, 48.0),
        ],
    )


def test_single_dense_series_is_distributed_across_partitions(spark):
    feed = make_input_df(
        spark,
        POINTS,
        [
            make_usage_row(parse_utc("2025-04-01") + i * HOUR / 10, 1)
            for i in range(2_400)
        ],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summaries = points._summarize_time_blocks(
            points.decode_size_deliveries(feed), 24 * HOUR
        )
        blocks_per_partition = Counter(
            to_tuples(summaries.select(spark_partition_id()))
        )
    assert (
        blocks_per_partition.total() == 40 and max(blocks_per_partition.values()) < 14
    )


def test_storage_type_breakdown_uses_latest_reading_per_day(plan):
    feed = [
        make_usage_row("2025-04-01 01:00", 9),
        make_usage_row("2025-04-01 23:59:59", 2),
        make_usage_row("2025-04-02", 0),
    ]
    feed += [
        make_usage_row("2025-04-01", 1, storage_type=name, region="unpriced")
        for name in ("live", None)
    ]
    assert_same_rows(
        plan("storage_type_breakdown", points=feed, pricing=PRICES).drop("gcp_project"),
        [
            (april_day(1), "live", 2, 3.0, 0.75, 4.0),
            (april_day(1), "unknown", 1, 1.0, 0.25, None),
            (april_day(2), "live", 1, 0.0, None, 0.0),
        ],
    )


def test_project_totals_upsert_newer_readings_and_ignore_stale_readings(plan, tmp_path):
    first_batch = [
        make_usage_row("2025-04-02", 5),
        make_usage_row("2025-04-02", 1, bucket="c"),
        make_usage_row("2025-04-01", 4, project="q", region="x"),
    ]
    plan(
        "stream_project_totals",
        points=first_batch,
        pricing=PRICES,
        work_dir=str(tmp_path / "state"),
    )
    second_batch = [
        make_usage_row("2025-04-01", 99),
        make_usage_row("2025-04-03", 0.5, bucket="c"),
        make_usage_row("2025-04-09", -1),
    ]
    assert_same_rows(
        plan(
            "stream_project_totals",
            points=second_batch,
            work_dir=str(tmp_path / "state"),
        ),
        [
            ("p", 2, 0, 5.5, 11.0, parse_utc("2025-04-03")),
            ("q", 1, 1, 4.0, None, parse_utc("2025-04-01")),
        ],
    )


def test_sliding_window_is_start_inclusive_and_end_exclusive(plan):
    feed = [make_usage_row("2025-04-02 05:59:59", 1, "2025-04-02 07:00")]
    feed += [make_usage_row("2025-04-02 06:00", 4, "2025-04-02 07:00")] * 2
    shared_windows = [
        (parse_utc(start), 3, 1, 3.0, 4.0)
        for start in ("2025-04-01 12:00", "2025-04-01 18:00", "2025-04-02")
    ]
    assert_same_rows(
        plan("stream_sliding_size_stats", points=feed).drop("region", "storage_class"),
        [
            (parse_utc("2025-04-01 06:00"), 1, 1, 1.0, 1.0),
            *shared_windows,
            (parse_utc("2025-04-02 06:00"), 2, 0, 4.0, 4.0),
        ],
    )
