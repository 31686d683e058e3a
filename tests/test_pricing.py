"""Tests for the price lookup and price history, using manually calculated expected values."""

import pytest

from bytetally.jobs.derived_tables import PriceHistory
from bytetally.operators.estimates import (
    early_deletion_fees,
    compute_tiered_project_cost,
)
from bytetally.operators.price_history import (
    compute_cost_at_historical_prices,
    build_price_periods,
)
from bytetally.operators.pricing import get_latest_price_candidates, build_price_lookup
from bytetally.operators.usage import daily_usage
from bytetally.sources.inputs import HISTORY, PRICING
from tests.compare import assert_same_rows
from tests.rows import (
    parse_utc,
    make_daily_snapshots,
    day,
    make_input_df,
    sku,
    snapshot,
)


def test_lookup_keeps_one_price_per_region_and_class(spark):
    included_skus = [
        sku("Standard Storage Town", ["north1", "global"], [0.02, 0.9]),
        sku("Archive Storage Town", ["north1"], [0.001]),
        sku("Nearline Storage Harbour", ["south1"], [0.0, 0.01]),
        sku("Coldline Storage Harbour", ["south1"], None),
        sku(
            "Standard Storage Greater LAND  Multi-region", ["north1", "south1"], [0.025]
        ),
        sku("Multi-region Standard Storage", ["south1"], [0.03]),
        sku("Legacy Storage Town", ["north1", None], [0.015]),
    ]
    excluded_keywords = (
        "Operations",
        "Network",
        "Egress",
        "Retrieval",
        "Replication",
        "Autoclass",
    )
    excluded_skus = [
        sku("Coldline Storage Land Multi-region", ["north1"], [0.007]),
        sku("Standard Storage Town", tiers=[0.5], export="2024-12-01"),
        sku("Standard Storage Town", tiers=[0.5], export=None),
        sku("Standard Storage Town", tiers=[0.7], unit="GIBIBYTE_DAY"),
        sku("Standard Storage Town", tiers=[], service="Other"),
        sku("Standard storage Town", tiers=[0.8]),
        sku("Standard Storage Town Dual-region", tiers=[0.04]),
        sku("Standard Storage Isles Multi-region", ["global"], [0.026]),
        sku("Coldline Storage Town", [], [0.004]),
        *(
            sku(f"Standard Storage {keyword} Town", tiers=[0.6])
            for keyword in excluded_keywords
        ),
    ]
    assert_same_rows(
        build_price_lookup(
            make_input_df(spark, PRICING, included_skus + excluded_skus)
        ),
        [
            ("north1", "REGIONAL", 0.02),
            ("north1", "ARCHIVE", 0.001),
            ("south1", "NEARLINE", 0.0),
            ("south1", "COLDLINE", None),
            ("land", "MULTI_REGIONAL", 0.025),
            (None, "MULTI_REGIONAL", 0.03),
            ("north1", "UNKNOWN", 0.015),
        ],
    )


def test_lookup_is_empty_when_latest_export_has_no_storage_skus(spark):
    pricing = [
        sku("Standard Storage Town"),
        sku("Cores", export="2025-02-01", service="Compute"),
    ]
    assert build_price_lookup(make_input_df(spark, PRICING, pricing)).isEmpty()


@pytest.mark.parametrize(
    ("description", "regions"),
    [
        ("Standard Storage Town", ["north1"]),
        ("Standard Storage Town", []),
        ("Standard Storage Town", None),
        ("Standard Storage Town Dual-region", ["north1"]),
    ],
)
def test_lookup_raises_on_storage_sku_with_empty_tiers(
    spark, tmp_path, description, regions
):
    make_input_df(
        spark, PRICING, [sku("Archive Storage Town"), sku(description, regions, [])]
    ).coalesce(1).write.parquet(str(tmp_path / "pricing"))
    with pytest.raises(Exception, match="empty tier list"):
        build_price_lookup(PRICING.scan(spark, str(tmp_path / "pricing"))).collect()


def test_tiered_cost_sorts_tiers_by_start_and_uses_most_expensive_schedule(spark):
    pricing = [
        sku("Standard Storage Town", tiers=[(100.0, 0.5), (0.0, 1.0), (None, 9.0)]),
        sku("Standard Storage Village", tiers=[(0.0, 0.0), (10.0, 0.75)]),
    ]
    usage_df = daily_usage(
        make_input_df(
            spark, HISTORY, make_daily_snapshots("2025-03-01", [20.0, 1_010.0])
        )
    )
    costs_df = compute_tiered_project_cost(
        usage_df, get_latest_price_candidates(make_input_df(spark, PRICING, pricing))
    )
    assert_same_rows(
        costs_df.select("tiered_cost_usd", "first_tier_cost_usd"),
        [(20.0, 10.0), (750.0, 505.0)],
    )


def test_deletion_fees_use_fifo_and_apply_only_within_minimum_storage_duration(spark):
    sizes = [10, 16, *[None] * 9, 19, *[None] * 9, 2]
    usage_df = daily_usage(
        make_input_df(
            spark,
            HISTORY,
            make_daily_snapshots("2025-03-01", sizes, storage_class="NEARLINE"),
        )
    )
    prices_df = build_price_lookup(
        make_input_df(spark, PRICING, [sku("Nearline Storage", tiers=[3.0])])
    )
    # Of the 17 GiB deleted, 10 predate the history, 6 had 10 days of minimum storage duration left and 1 had 20.
    fees_df = early_deletion_fees(usage_df, prices_df).select(
        "deleted_gib", "early_gib", "fee_usd"
    )
    assert_same_rows(fees_df, [(17.0, 7.0, (6 * 10 + 1 * 20) / 30 * 3.0)])


PRICES_BY_EXPORT = {
    "2025-01-01": {"Standard": 2.0, "Archive": 1.0},
    "2025-01-02": {"Standard": 2.0, "Archive": 1.0},
    "2025-01-03": {},
    "2025-01-04": {"Standard": 2.0},
    "2025-01-05 12:00": {"Standard": 3.0, "Archive": 1.0},
}
EXPECTED_PERIODS = [
    ("north1", "REGIONAL", parse_utc("2025-01-01"), parse_utc("2025-01-05 12:00"), 2.0),
    ("north1", "REGIONAL", parse_utc("2025-01-05 12:00"), None, 3.0),
    ("north1", "ARCHIVE", parse_utc("2025-01-01"), parse_utc("2025-01-04"), 1.0),
    ("north1", "ARCHIVE", parse_utc("2025-01-05 12:00"), None, 1.0),
]


def make_export_rows(*export_times: str) -> list[dict]:
    storage_skus = [
        sku(f"{name} Storage", tiers=[usd], export=t)
        for t in export_times
        for name, usd in PRICES_BY_EXPORT[t].items()
    ]
    return storage_skus + [
        sku("Cores", export=export_time, service="Compute")
        for export_time in export_times
    ]


def test_periods_skip_incomplete_exports_and_restart_after_delisting(spark):
    assert_same_rows(
        build_price_periods(
            make_input_df(spark, PRICING, make_export_rows(*PRICES_BY_EXPORT))
        ),
        EXPECTED_PERIODS,
    )


def test_incremental_merge_matches_full_rebuild(spark, tmp_path):
    price_history = PriceHistory(spark, str(tmp_path))
    for export_time in PRICES_BY_EXPORT:
        price_history.merge(
            make_input_df(spark, PRICING, make_export_rows(export_time))
        )
    assert_same_rows(price_history.read(), EXPECTED_PERIODS)

    price_history.merge(
        make_input_df(spark, PRICING, make_export_rows(*PRICES_BY_EXPORT))
    )
    assert_same_rows(price_history.read(), EXPECTED_PERIODS)


def test_historical_cost_uses_price_as_of_start_of_day(spark):
    snapshots = [
        snapshot(observed_at)
        for observed_at in (
            "2024-12-31 23:00",
            "2025-01-01",
            "2025-01-05 23:00",
            "2025-01-06",
        )
    ]
    periods_df = build_price_periods(
        make_input_df(spark, PRICING, make_export_rows(*PRICES_BY_EXPORT))
    )
    costs_df = compute_cost_at_historical_prices(
        daily_usage(make_input_df(spark, HISTORY, snapshots)), periods_df
    )
    assert_same_rows(
        costs_df.select("observation_date", "monthly_cost_usd"),
        [
            (day("2024-12-31"), None),
            (day("2025-01-01"), 2.0),
            (day("2025-01-05"), 2.0),
            (day("2025-01-06"), 3.0),
        ],
    )
