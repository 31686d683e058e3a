"""Tests for cost, spend and billing plans on small inputs with hand-computed expected results."""

import pytest

from bytetally.jobs.statements import UnbalancedStatementsError
from tests.compare import assert_same_rows
from tests.faults import stop_before_move
from tests.rows import (
    GIB,
    NAN,
    activity,
    parse_utc,
    bill_line,
    budget,
    make_daily_snapshots,
    day,
    point,
    series,
    sku,
    snapshot,
)

FEBRUARY = day("2025-02-01")
MARCH = day("2025-03-01")
APRIL = day("2025-04-01")
# In April, one GiB costs 1 USD a day as REGIONAL and 0.1 USD as ARCHIVE.
PRICES = [sku("Standard Storage", tiers=[30.0]), sku("Archive Storage", tiers=[3.0])]


def test_collect_and_price_combines_polled_series_with_history(plan):
    polled = [
        *[series("2025-04-02", [point("2025-04-01 12:00", 3 * GIB)])] * 2,
        series("2025-04-03", [point("2025-04-02 12:00", 9 * GIB)]),
        series("2025-04-03", [point("2025-04-02 12:00", -1)], bucket="fails its poll"),
    ]
    history = [
        snapshot("2025-04-01", 2),
        snapshot(None, None),
        snapshot("2025-04-01", NAN, storage_class="STANDARD"),
    ]
    assert_same_rows(
        plan(
            "collect_and_price", history=history, polled_series=polled, pricing=PRICES
        ),
        [
            (APRIL, "p", "b", 3.0, 90.0, "north1", "REGIONAL"),
            (APRIL, "p", "b", NAN, None, "north1", "STANDARD"),
            (None, "p", "b", None, None, "north1", "REGIONAL"),
        ],
    )


def test_project_totals_sum_buckets_while_report_takes_max(plan):
    history = [
        snapshot("2025-04-01", gib, bucket)
        for gib, bucket in [(1, "a"), (2, "a"), (3, "b"), (-9, "c")]
    ]
    history += [
        snapshot("2025-04-01", 4, project=project, storage_class="STANDARD")
        for project in "pq"
    ]
    assert_same_rows(
        plan("project_cost_totals", history=history, pricing=PRICES),
        [(APRIL, "p", 9.0, 4.0, 150.0, 90.0), (APRIL, "q", 4.0, 4.0, None, None)],
    )


def test_cost_change_breaks_down_into_four_components(plan):
    pricing = [
        sku("Standard Storage", tiers=[2.0]),
        sku("Standard Storage", tiers=[3.0], export="2025-04-02"),
    ]
    history = make_daily_snapshots("2025-04-01", [10, 14, None, 14])
    history += [snapshot("2025-04-01", 5, "old"), snapshot("2025-04-02", 1, "new")]
    assert_same_rows(
        plan("cost_change_breakdown", history=history, pricing=pricing),
        [("p", day("2025-04-02"), 45.0, 8.0, 14.0, 3.0, 10.0)],
    )


def test_multi_region_cost_range_uses_min_and_max_class_price(plan):
    tiers_by_class = {"Standard": [4.0], "Archive": [0.5], "Coldline": None}
    pricing = [
        sku(f"{name} Storage Land Multi-region", tiers=tiers)
        for name, tiers in tiers_by_class.items()
    ]
    sizes = [(1, "a", "land"), (1, "a", "land"), (2, "b", "land"), (5, "c", "sea")]
    history = [
        snapshot("2025-04-01", gib, bucket, "p", region, "MULTI_REGIONAL")
        for gib, bucket, region in sizes
    ]
    assert_same_rows(
        plan(
            "multi_region_cost_range",
            history=[*history, snapshot("2025-04-01", region="land")],
            pricing=pricing,
        ),
        [(APRIL, "p", "land", 3.0, 1.5, 12.0), (APRIL, "p", "sea", 5.0, None, None)],
    )


def test_monthly_spend_is_prorated_by_days_in_month(plan):
    history = [
        snapshot("2025-02-28 23:59:59.999999", 28),
        *make_daily_snapshots("2025-03-01", [31, None, 62]) * 2,
    ]
    history += [
        snapshot("2025-03-01", 31, bucket, storage_class="STANDARD")
        for bucket in ("b", "unpriced")
    ]
    assert_same_rows(
        plan(
            "monthly_spend_by_bucket",
            history=[*history, snapshot("2025-03-31", 0)],
            pricing=PRICES,
        ),
        [
            (FEBRUARY, "p", "b", 1, 1.0, 0.0, 30.0),
            (MARCH, "p", "b", 3, 4.0, 1.0, 90.0),
            (MARCH, "p", "unpriced", 1, 1.0, 1.0, None),
        ],
    )


def test_month_to_date_spend_equals_projection_at_month_end_then_resets(plan):
    history = make_daily_snapshots("2025-04-27", [2, 0, None, 3, 31]) + [
        snapshot("2025-04-29", storage_class="STANDARD")
    ]
    assert_same_rows(
        plan("project_month_to_date_spend", history=history, pricing=PRICES).drop(
            "gcp_project"
        ),
        [
            (day("2025-04-27"), 2.0, 2.0, 8.0),
            (day("2025-04-28"), 0.0, 2.0, 2.0),
            (day("2025-04-30"), 3.0, 5.0, 5.0),
            (day("2025-05-01"), 30.0, 30.0, 930.0),
        ],
    )


def test_spend_cube_counts_distinct_buckets_across_storage_classes(plan):
    history = [
        snapshot("2025-04-01", 30),
        snapshot("2025-04-01", 60, storage_class="STANDARD"),
    ]
    cube = plan(
        "spend_cube",
        history=[*history, snapshot("2025-04-01", 90, project="q")],
        pricing=PRICES,
    )
    expected = [
        (None, None, 2, 6.0, 120.0),
        (None, "REGIONAL", 2, 4.0, 120.0),
        (None, "STANDARD", 1, 2.0, None),
        ("p", None, 1, 3.0, 30.0),
        ("p", "REGIONAL", 1, 1.0, 30.0),
        ("p", "STANDARD", 1, 2.0, None),
        ("q", None, 1, 3.0, 90.0),
        ("q", "REGIONAL", 1, 3.0, 90.0),
    ]
    assert_same_rows(
        cube,
        [
            (APRIL, project, region, *rest)
            for project, *rest in expected
            for region in ("north1", None)
        ],
    )


def test_top_buckets_break_ties_by_name_and_report_share_of_project_spend(plan):
    sizes = {"a": 2 + 2**-30, "B": 2 - 2**-30, "c": 6, "free": 0}
    history = [snapshot("2025-04-01", gib, bucket) for bucket, gib in sizes.items()]
    history.append(snapshot("2025-04-01", 0, project="q"))
    assert_same_rows(
        plan("top_buckets_per_project", history=history, pricing=PRICES, top=2),
        [
            (APRIL, "p", 1, "c", 6.0, 0.6),
            (APRIL, "p", 2, "B", sizes["B"], sizes["B"] / 10),
        ],
    )


def test_cost_pool_is_allocated_by_spend_or_left_unallocated(plan):
    history = [
        snapshot("2025-04-01", gib, bucket)
        for gib, bucket in [(1, "a"), (3, "b"), (0, "free")]
    ]
    bill = [bill_line("2025-04-01", 10)] * 2 + [
        bill_line("2025-04-30", -2, unit="COUNT"),
        bill_line("2025-03-31", -5),
    ]
    bill += [
        bill_line("2025-04-02", 99, bucket="a"),
        bill_line("2025-04-02", 7, project=None),
    ]
    assert_same_rows(
        plan("allocate_billed_cost", history=history, pricing=PRICES, bill=bill),
        [
            (APRIL, "p", "a", 0.25, 2.0),
            (APRIL, "p", "b", 0.75, 6.0),
            (MARCH, "p", None, 1.0, -5.0),
            (APRIL, None, None, 1.0, 7.0),
        ],
    )


def test_reconciliation_tolerance_is_inclusive(plan):
    estimated = {"edge": 75, "over": 90, "under": 30, "credited": 30, "unbilled": 30}
    history = [
        snapshot("2025-04-01", usd, project=project)
        for project, usd in estimated.items()
    ]
    bill = [
        bill_line("2025-04-09", 60, project)
        for project in ("edge", "over", "under", "credited", None)
    ] * 2
    bill += [
        bill_line("2025-04-09", -60, "credited"),
        bill_line("2025-03-09", 1, "unbilled", unit="COUNT"),
    ]
    history.append(snapshot("2025-03-09", project="unbilled"))
    assert_same_rows(
        plan(
            "reconcile_estimate_with_bill",
            history=history,
            pricing=PRICES,
            bill=bill,
            tolerance=0.25,
        ),
        [
            (APRIL, "edge", 75.0, 60.0, 1.25, "match"),
            (APRIL, "over", 90.0, 60.0, 1.5, "over"),
            (APRIL, "under", 30.0, 60.0, 0.5, "under"),
            (APRIL, "credited", 30.0, 0.0, None, "over"),
            (APRIL, "unbilled", 30.0, None, None, "not_billed"),
            (APRIL, None, None, 60.0, None, "no_estimate"),
        ],
    )


def test_billed_days_without_valid_snapshot_are_unobserved(plan):
    bill = [
        bill_line(f"2025-04-0{day_of_month}", usd, bucket="b")
        for day_of_month, usd in [(1, 1), (2, 2), (3, 5), (3, -1)]
    ] * 2
    bill += [
        bill_line("2025-04-05", 9, bucket="b", unit="COUNT"),
        bill_line("2025-04-05", 9),
    ]
    assert_same_rows(
        plan(
            "unobserved_billed_storage",
            history=make_daily_snapshots("2025-04-01", [1, NAN, None, 1]),
            bill=bill,
        ),
        [(APRIL, "p", "b", 3, 2, 7.0, 6.0)],
    )


def test_billed_class_uses_latest_description_of_highest_cost_sku(plan):
    buckets = ("tied", "credited", "undescribed", "unbilled")
    history = [
        snapshot("2025-04-01", 1, bucket, storage_class="MULTI_REGIONAL")
        for bucket in buckets
    ]
    charges = [
        ("tied", "S2", 5),
        ("tied", "S1", 5),
        ("credited", "S1", 9),
        ("credited", "S1", -8),
        ("credited", "S2", 2),
        ("undescribed", "S3", 1),
    ]
    bill = [
        bill_line("2025-04-01", usd, "p", bucket, sku_id)
        for bucket, sku_id, usd in charges
    ]
    pricing = [
        sku("Standard Storage", sku_id="S1"),
        sku("Archive Coldline Dual-region", sku_id="S1", export="2025-02-01"),
        sku(None, sku_id="S1", export="2025-03-01"),
        sku("nearline", sku_id="S2"),
    ]
    assert_same_rows(
        plan(
            "multi_region_billed_class",
            history=[*history, snapshot("2025-04-01")],
            bill=bill + bill[:1],
            pricing=pricing,
        ),
        [
            ("p", "tied", "S1", "COLDLINE", True),
            ("p", "credited", "S2", "UNKNOWN", False),
            ("p", "undescribed", "S3", None, None),
            ("p", "unbilled", None, None, None),
        ],
    )


def test_price_change_impact_uses_last_known_size_when_project_snapshot_is_missing(
    plan,
):
    pricing = [
        sku("Standard Storage", tiers=[2.0]),
        sku("Standard Storage", tiers=[3.0], export="2025-04-03 00:00:01"),
    ]
    history = make_daily_snapshots(
        "2025-04-01", [1, 1, 1, 4, 9, 9, 9, 9]
    ) + make_daily_snapshots("2025-04-01", [50, 50], bucket="deleted")
    history += make_daily_snapshots(
        "2025-04-01", [6, 7, None, None, 8, 8, 8, 8], project="missed"
    )
    history += make_daily_snapshots("2025-04-05", [1], project="not yet there")
    change_key = (parse_utc("2025-04-03 00:00:01"), "north1", "REGIONAL")
    assert_same_rows(
        plan("price_change_impact", history=history, pricing=pricing),
        [
            (*change_key, "p", 2.0, 3.0, 1, 4.0, 4.0, 0),
            (*change_key, "missed", 2.0, 3.0, 1, 7.0, 7.0, 2),
        ],
    )


def test_early_deletion_fees_cover_data_created_or_deleted_during_observed_period(plan):
    def make_archive_snapshots(first_day: str, sizes, **labels) -> list[dict]:
        return make_daily_snapshots(first_day, sizes, storage_class="ARCHIVE", **labels)

    history = make_daily_snapshots("2025-04-01", [1] * 20) + make_archive_snapshots(
        "2025-04-03", [1_000] * 5, bucket="deleted"
    )
    history += make_archive_snapshots(
        "2025-04-03", [1_000] * 5 + [0] * 13
    ) + make_archive_snapshots("2025-04-01", [7] * 5, bucket="old")
    history += make_archive_snapshots(
        "2025-04-10", [5] * 8, bucket="only late"
    ) + make_archive_snapshots("2025-04-01", [0, 9, 9], project="silent")
    fees = plan("early_deletion_fees", history=history, pricing=PRICES)
    assert_same_rows(
        fees.select("bucket_name", "deleted_gib", "early_gib", "fee_usd"),
        [
            ("deleted", 1_000.0, 1_000.0, 36_000.0),
            ("b", 1_000.0, 1_000.0, 36_000.0),
            ("old", 7.0, 0.0, 0.0),
        ],
    )


def test_spend_spikes_flag_new_bucket_but_ignore_moves_and_missed_runs(plan):
    def make_constant_snapshots(
        first_offset: int, last_offset: int, gib: float, **labels
    ) -> list[dict]:
        return make_daily_snapshots(
            "2025-03-01",
            [None] * first_offset + [gib] * (last_offset - first_offset + 1),
            **labels,
        )

    history = (
        make_constant_snapshots(0, 39, 10)
        + make_constant_snapshots(0, 27, 20, project="missed")
        + make_constant_snapshots(32, 39, 20, project="missed")
    )
    history += (
        make_constant_snapshots(0, 11, 500, project="from")
        + make_constant_snapshots(12, 16, 500, bucket="to")
        + make_constant_snapshots(19, 39, 500, bucket="later")
    )
    history += make_constant_snapshots(
        0, 22, 100, bucket="cooled"
    ) + make_constant_snapshots(23, 39, 100, bucket="cooled", storage_class="ARCHIVE")
    spikes = plan(
        "spend_spike_explanation",
        history=history + make_constant_snapshots(30, 39, 50, bucket="new"),
        pricing=PRICES,
    )
    assert_same_rows(
        spikes.select(
            "spike_date", "estate_usd", "rise_usd", "bucket_name", "explained_share"
        ),
        [(day("2025-03-31"), 530 * 30.0 + 100 * 3.0, 1_500.0, "new", 1.0)],
    )


def test_budget_alert_uses_budget_as_of_alert_date_and_ignores_later_increase(plan):
    history = [
        row
        for project in ("p", "zero", "other month")
        for row in make_daily_snapshots("2025-04-01", [1] * 9, project=project)
    ]
    budgets = [
        budget(30, "2025-03-01"),
        *(budget(usd, "2025-04-03 23:59:59") for usd in (99, 5, NAN, -1)),
    ]
    budgets += [budget(999, "2025-04-08"), budget(0, "2025-04-09", project="zero")]
    budgets.append(budget(0, "2025-03-01", "2025-03-01", "other month"))
    assert_same_rows(
        plan("project_budget_alerts", history=history, pricing=PRICES, budgets=budgets),
        [
            (
                "p",
                APRIL,
                day("2025-04-03"),
                budgets[2]["budget_id"],
                5.0,
                3.0,
                30.0,
                day("2025-04-06"),
            ),
            (
                "zero",
                APRIL,
                day("2025-04-09"),
                budgets[6]["budget_id"],
                0.0,
                9.0,
                30.0,
                day("2025-04-09"),
            ),
        ],
    )


def test_fees_can_make_colder_class_net_savings_negative(plan):
    pricing = [
        sku(f"{name} Storage", tiers=[usd])
        for name, usd in [("Nearline", 4.0), ("Coldline", 2.0), ("Archive", 1.0)]
    ]
    history = [
        snapshot("2025-04-30", 10, bucket, storage_class="NEARLINE")
        for bucket in ("b", "no activity")
    ]
    daily_activity = [
        ("2025-04-01", 100, 6, 5, 2_000),
        ("2025-04-30", None, -1, None, 1_000),
        ("2025-03-31", 9, 9, 0, 9_000),
    ]
    activity_rows = [
        activity(*values, storage_class="NEARLINE") for values in daily_activity
    ]
    savings = plan(
        "net_colder_class_savings",
        history=history,
        pricing=pricing,
        activity=activity_rows * 2,
    )
    assert_same_rows(
        savings.select(savings.columns[4:]),
        [
            ("COLDLINE", 10.0, -20.0, 1.0, 14.0, 0.04, 59.96),
            ("ARCHIVE", 10.0, -30.0, 4.0, 52.0, 0.1, -312.1),
        ],
    )


def test_closed_month_is_immutable_and_late_lines_post_to_next_month(plan, tmp_path):
    def run_billing_close(*lines):
        statements_df = plan(
            "monthly_billing_close", bill=lines, work_dir=str(tmp_path / "work")
        )
        return statements_df.drop("gcp_project", "bucket_name")

    on_time_lines = [
        bill_line("2025-03-31", usd, exported="2025-04-03 23:59:59.999999")
        for usd in (5e-6, -2e-6)
    ]
    assert_same_rows(
        run_billing_close(*on_time_lines, *on_time_lines),
        [(MARCH, 2, 5, -2, 0, 3, False)],
    )
    with stop_before_move("_current"):
        run_billing_close(bill_line("2025-03-31", -1e-6, exported="2025-04-04"))
    march_files = {
        file for file in run_billing_close().inputFiles() if "2025-03-01" in file
    }

    statements = run_billing_close(bill_line("2025-04-09", 7e-6, exported="2025-04-10"))
    assert_same_rows(
        statements, [(MARCH, 2, 5, -2, 0, 3, True), (APRIL, 2, 7, 0, -1, 6, False)]
    )
    assert march_files and march_files < set(statements.inputFiles())
    with pytest.raises(UnbalancedStatementsError):
        run_billing_close(bill_line("2025-03-01", 1.0, exported="2025-03-02"))
