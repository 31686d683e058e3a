"""Tests for the models against brute-force reference implementations and holdout data."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import datediff, lit

from bytetally.models import clusters, forecast, idle, rates, segments, spikes
from bytetally.models.baseline import sigma_clipped_baseline
from bytetally.operators.price_history import (
    compute_cost_at_historical_prices,
    build_price_periods,
)
from bytetally.operators.usage import bucket_sizes, daily_usage, filter_by_date_range
from bytetally.plans import modelling
from bytetally.schemas import USAGE_KEY, PRICE_COLUMN
from bytetally.sources.inputs import BILL, HISTORY, PRICING
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    GIB,
    NAN,
    bill_line,
    make_daily_snapshots,
    day,
    make_input_df,
    sku,
    snapshot,
)

BUCKET_KEY = ["gcp_project", "bucket_name"]
UNUSABLE_SNAPSHOTS = [
    snapshot(None),
    snapshot("2025-01-20", NAN),
    snapshot("2025-01-20", -1),
    snapshot("2025-01-20", 1, None),
]


def build_size_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot sizes to one row per bucket and one column per day, with NaN where a bucket was not observed."""
    sizes = run_reference_sql(data_dir, "bucket_sizes").to_pandas(date_as_object=False)
    return sizes.pivot(
        index=BUCKET_KEY, columns="observation_date", values="size_gib"
    ).sort_index(axis=1)


def test_forecast_beats_naive_baseline_on_holdout(spark, sample_dir):
    sizes = build_size_matrix(sample_dir)
    eligible = sizes[
        sizes["2025-04-16"].notna() & (sizes.loc[:, :"2025-04-16"].count(axis=1) >= 28)
    ]
    actual = eligible.loc[:, "2025-04-17":"2025-04-30"].to_numpy()

    result = (
        modelling.bucket_size_forecast(spark, sample_dir)
        .toPandas()
        .pivot(index=BUCKET_KEY, columns="forecast_date")
    )
    predicted = result["predicted_gib"].to_numpy()
    assert result.index.equals(eligible.index)
    np.testing.assert_allclose(result["actual_gib"], actual)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()

    def compute_smape(prediction):
        return np.nanmean(
            np.abs(prediction - actual) / np.maximum(prediction + actual, 1e-300)
        )

    assert compute_smape(predicted) <= 0.6 * compute_smape(
        eligible[["2025-04-16"]].to_numpy()
    )


def test_forecast_extrapolates_each_pattern_and_ignores_future_data(spark):
    patterns = {
        "empty": lambda t: 0.0,
        "flat": lambda t: 7.0,
        "linear": lambda t: 10.0 + 2 * t,
        "draining": lambda t: max(75.0 - t, 0.0),
        "compound": lambda t: 1.02**t,
        "weekly": lambda t: 10.0 + t % 7,
        "monthly": lambda t: 10.0 + (t + 15) % 30,
        "glitch": lambda t: 500.0 if t == 69 else 10.0 + t,
    }
    history = list(UNUSABLE_SNAPSHOTS)
    for name, pattern in patterns.items():
        history += make_daily_snapshots(
            "2025-01-01",
            [None if t == 65 else pattern(t) for t in range(70)] + [999.0] * 14,
            bucket=name,
        )

    forecast_df = forecast.forecast_sizes(
        make_input_df(spark, HISTORY, history), origin=day("2025-03-11")
    )
    day_offset = datediff("forecast_date", lit(day("2025-01-01")))
    expected = [
        (name, t, pattern(t))
        for name, pattern in patterns.items()
        for t in range(70, 84)
    ]
    assert_same_rows(
        forecast_df.select("bucket_name", day_offset, "predicted_gib"), expected
    )


def test_idle_prediction_beats_base_rate_on_holdout(spark, sample_dir):
    sizes = build_size_matrix(sample_dir).dropna(subset=[pd.Timestamp("2025-03-31")])
    holdout = sizes.loc[:, "2025-04-01":"2025-04-30"]
    labels = (holdout.eq(sizes["2025-03-31"], axis=0) | holdout.isna()).all(axis=1)[
        holdout.count(axis=1) >= 15
    ]

    predictions_df = modelling.idle_bucket_prediction(spark, sample_dir)
    result = predictions_df.toPandas().set_index(BUCKET_KEY).sort_index()
    assert result.index.equals(sizes.index)
    assert result.stayed_idle.dropna().to_dict() == labels.to_dict()
    assert result.idle_probability.between(0, 1).all()

    brier_score = ((result.idle_probability - labels.astype(float)) ** 2).mean()
    assert brier_score <= 0.5 * labels.var(ddof=0)
    assert idle.prediction_errors(predictions_df).first() == pytest.approx(
        (len(labels), brier_score, labels.var(ddof=0))
    )


def test_idle_probability_does_not_depend_on_future_data(spark, data_dir):
    origin = day("2025-03-31")
    history_df = HISTORY.read(spark, data_dir)
    with_future_df = idle.predict_idle(bucket_sizes(history_df), origin).drop(
        "stayed_idle"
    )
    without_future_df = idle.predict_idle(
        bucket_sizes(filter_by_date_range(history_df, None, origin)), origin
    ).drop("stayed_idle")
    assert_same_rows(with_future_df, without_future_df)


def test_clusters_are_compact_and_most_buckets_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    weekly_sizes = (
        build_size_matrix(sample_dir)
        .loc[:, "2025-01-06":"2025-04-27"]
        .T.resample("W")
        .mean()
        .T.dropna()
    )
    profiles = weekly_sizes.div(weekly_sizes.mean(axis=1), axis=0).dropna()

    result = (
        modelling.growth_profile_clusters(spark, sample_dir)
        .toPandas()
        .set_index(BUCKET_KEY)
        .sort_index()
    )
    assert result.index.equals(profiles.index)
    assert set(result.cluster_id) == set(range(6))

    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_clustering_is_scale_invariant(spark):
    sizes_by_bucket = {
        "small": [1.0] * 7 + [3.0] * 7,
        "large": [100.0] * 7 + [300.0] * 7,
        "flat": [2.0] * 14,
    }
    sizes_by_bucket |= {"empty": [0.0] * 14, "short-lived": [1.0] * 7}
    history = [
        row
        for name, sizes in sizes_by_bucket.items()
        for row in make_daily_snapshots("2025-01-13", sizes, bucket=name)
    ]
    clustering = clusters.cluster_growth(
        make_input_df(spark, HISTORY, history + UNUSABLE_SNAPSHOTS),
        day("2025-01-13"),
        weeks=2,
    )

    cluster_by_bucket = {
        row.bucket_name: row.cluster_id for row in clustering.members.collect()
    }
    assert cluster_by_bucket.keys() == {"small", "large", "flat"}
    assert (
        cluster_by_bucket["small"]
        == cluster_by_bucket["large"]
        != cluster_by_bucket["flat"]
    )
    assert_same_rows(
        clustering.centres.drop("cluster_id"), [((0.5, 1.5), 2), ((1.0, 1.0), 1)]
    )


@pytest.mark.parametrize(("buckets", "shapes"), [(1, 1), (2, 2), (40, 1), (40, 3)])
def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, buckets, shapes
):
    history = []
    for i in range(buckets):
        history += make_daily_snapshots(
            "2025-01-13", [1.0] * 7 + [2.0 + i % shapes] * 21, bucket=f"b{i}"
        )
    clustering = clusters.cluster_growth(
        make_input_df(spark, HISTORY, history), day("2025-01-13"), weeks=4
    )
    assert clustering.centres.count() == shapes
    assert_same_rows(clustering.members.select("distance"), [(0.0,)] * buckets)


def segmentation_cost(log_sizes: np.ndarray, change_points) -> float:
    return sum(
        segment.var() * len(segment) + 0.5
        for segment in np.split(log_sizes, change_points)
    )


def test_segmentation_cost_matches_brute_force_optimum(spark):
    rng = np.random.default_rng(3)
    sizes_by_bucket = {
        f"b{n}": rng.choice([0.0, 1.0, 1.5, 2.5, 4.0, 1e6], size=n % 10 + 1)
        for n in range(300)
    }
    history = [
        row
        for name, values in sizes_by_bucket.items()
        for row in make_daily_snapshots("2025-01-01", values, bucket=name)
    ]

    segments_by_bucket = defaultdict(list)
    segments_df = segments.segment_size_history(
        bucket_sizes(make_input_df(spark, HISTORY, history + UNUSABLE_SNAPSHOTS))
    )
    for row in segments_df.sort("start_date").collect():
        segments_by_bucket[row.bucket_name].append(row)
    assert segments_by_bucket.keys() == sizes_by_bucket.keys()
    for name, values in sizes_by_bucket.items():
        *change_points, length = itertools.accumulate(
            row.observed_days for row in segments_by_bucket[name]
        )
        assert length == len(values)
        assert [row.mean_gib for row in segments_by_bucket[name]] == pytest.approx(
            [segment.mean() for segment in np.split(values, change_points)]
        )
        log_sizes = np.log1p(values * GIB)
        splits = (
            split
            for count in range(length)
            for split in itertools.combinations(range(1, length), count)
        )
        assert segmentation_cost(log_sizes, change_points) == pytest.approx(
            min(segmentation_cost(log_sizes, split) for split in splits)
        )


def test_segmentation_detects_bulk_load_across_missing_days(spark):
    history = make_daily_snapshots(
        "2025-01-01", [1, 1, None, 1, None, 50, 50]
    ) + make_daily_snapshots("2025-01-01", [9] * 40, bucket="constant")
    assert_same_rows(
        segments.segment_size_history(
            bucket_sizes(make_input_df(spark, HISTORY, history))
        ).drop("gcp_project"),
        [
            ("b", day("2025-01-01"), day("2025-01-04"), 3, 1.0),
            ("b", day("2025-01-06"), day("2025-01-07"), 2, 50.0),
            ("constant", day("2025-01-01"), day("2025-02-09"), 40, 9.0),
        ],
    )


def reference_sigma_clip(values: np.ndarray) -> tuple:
    inliers, iterations = values, 0
    while (
        iterations < 10
        and np.ptp(inliers) > 0
        and (is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        float(inliers.mean()),
        float(inliers.std()),
        iterations,
    )


def test_baseline_matches_reference_sigma_clipping(spark, data_dir):
    groups = (
        run_reference_sql(data_dir, "daily_growth")
        .to_pandas()
        .groupby(["region", "storage_class"])
        .growth
    )
    expected = [
        (*key, *reference_sigma_clip(values.to_numpy())) for key, values in groups
    ]
    assert_same_rows(modelling.clipped_growth_baseline(spark, data_dir), expected)


def test_baseline_keeps_constant_and_boundary_values_and_stops_after_ten_iterations(
    spark,
):
    groups = {
        "equal": [0.1] * 30,
        "limit": [0.1] * 9 + [0.7],
        "endless": [0.0] * 50 + [10.0**n for n in range(12)],
    }
    rows = [(name, "c", value) for name, values in groups.items() for value in values]
    growth_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["region", "storage_class", "growth"])
    )
    assert_same_rows(
        sigma_clipped_baseline(growth_df).select("region", "kept_count", "rounds"),
        [("equal", 30, 0), ("limit", 10, 0), ("endless", 52, 10)],
    )


def test_fitted_rates_minimise_loss(spark, data_dir):
    examples = run_reference_sql(data_dir, "billed_usage").to_pandas()
    usage = examples.pivot(
        index=["usage_month", "gcp_project", "billed_usd"],
        columns=["region", "storage_class"],
        values="gib_months",
    )
    result = (
        modelling.effective_rate_fit(spark, data_dir)
        .toPandas()
        .set_index(["region", "storage_class"])
    )
    assert result.example_count.to_dict() == usage.count().to_dict()

    scale = np.sqrt(usage.sum(axis=1).to_numpy())
    x = usage.fillna(0).to_numpy() / scale[:, None]
    y = usage.index.get_level_values("billed_usd").to_numpy() / scale
    fitted_rates = result.usd_per_gibibyte_per_month[usage.columns].to_numpy()
    reference_rates = np.zeros(x.shape[1])
    for _, j in itertools.product(range(500), range(len(reference_rates))):
        reference_rates[j] = max(
            reference_rates[j]
            + x[:, j] @ (y - x @ reference_rates) / (x[:, j] @ x[:, j]),
            0,
        )
    assert (fitted_rates >= 0).all()
    assert np.sum((x @ fitted_rates - y) ** 2) <= np.sum(
        (x @ reference_rates - y) ** 2
    ) + 1e-6 * (y @ y)


def test_fit_recovers_true_rates(spark):
    true_rates = {"r1": 0.5, "r2": 0.25, "r3": 2.0, "r4": 1.0}
    project_usages = [
        {"r1": 80, "r2": 4},
        {"r2": 60},
        {"r3": 40, "r4": 2},
        {"r4": 50, "r1": 1},
        {"r3": 30, "r2": 1},
    ]
    history = list(UNUSABLE_SNAPSHOTS)
    bill_lines = [bill_line("2025-04-01", 5.0, project=None)]
    for i, usage_by_region in enumerate(project_usages):
        for region, gib_months in usage_by_region.items():
            history.append(
                snapshot("2025-04-01", 30 * gib_months, project=f"p{i}", region=region)
            )
            bill_lines += [
                bill_line("2025-04-09", gib_months * true_rates[region], f"p{i}")
            ] * 2

    fit = rates.fit_rates(
        daily_usage(make_input_df(spark, HISTORY, history)),
        make_input_df(spark, BILL, bill_lines),
    )
    assert dict(fit.rates.select("region", PRICE_COLUMN).collect()) == pytest.approx(
        true_rates, rel=1e-3
    )
    assert fit.loss <= 1e-6 * fit.zero_rate_loss


def test_fit_meets_tolerance_with_many_correlated_features(spark):
    rng = np.random.default_rng(5)
    true_rates, history, bill_lines = rng.uniform(0.1, 2.0, 1_200), [], []
    for i in range(1_500):
        # Each project uses adjacent regions in nearly equal amounts, so the features are highly correlated.
        regions, gib_months = (i + np.arange(6)) % 1_200, rng.uniform(
            1, 100
        ) * rng.uniform(0.95, 1.05, 6)
        project = f"p{i}"
        history += [
            snapshot("2025-04-01", 30 * gib, "b", project, f"r{r}")
            for r, gib in zip(regions, gib_months)
        ]
        bill_lines.append(
            bill_line("2025-04-09", gib_months @ true_rates[regions], project)
        )

    fit = rates.fit_rates(
        daily_usage(make_input_df(spark, HISTORY, history)),
        make_input_df(spark, BILL, bill_lines),
    )
    fitted_rates = dict(fit.rates.select("region", PRICE_COLUMN).collect())
    usage = np.array([row["total_bytes"] / GIB / 30 for row in history]).reshape(-1, 6)
    predicted = (
        usage
        * np.array([fitted_rates[row["region"]] for row in history]).reshape(-1, 6)
    ).sum(axis=1)
    billed = np.array([line["cost_micros"] / 1e6 for line in bill_lines])
    weights = 1 / usage.sum(axis=1)
    assert len(fitted_rates) == 1_200
    assert weights @ (predicted - billed) ** 2 <= rates.TOLERANCE * (
        weights @ billed**2
    )


def test_solver_constrains_negative_rate_to_zero():
    usage = np.array([[1.0, 0.0], [1.0, 1.0]])
    bills = np.array([2.0, 1.0])
    gram = usage.T @ usage
    equations = rates.NormalEquations(
        *gram.nonzero(), gram.ravel(), usage.T @ bills, bills @ bills
    )
    assert rates.solve_non_negative(equations) == pytest.approx([1.5, 0.0])


def test_injected_spikes_are_detected_and_attributed_to_root_causes(spark):
    def simulate_size(project: int, bucket: int, t: int) -> float | None:
        if project == 0 and t in (10, 11):
            return None
        gib = 100 + t + math.sin(7 * t + 3 * project + bucket)
        if (project, bucket, t) == (1, 1, 13):
            return 1.0
        bulk_load_gib = 900 * ((project, bucket) == (2, 0) and t >= 16)
        two_cause_spike_gib = (
            600 * ((project, bucket) == (4, 1)) + 100 * (project == 3)
        ) * (t >= 20)
        return gib + bulk_load_gib + two_cause_spike_gib

    history = list(UNUSABLE_SNAPSHOTS)
    for project, bucket in itertools.product(range(8), range(4)):
        labels = {
            "region": f"r{bucket % 2}",
            "storage_class": ["REGIONAL", "ARCHIVE"][bucket // 2],
        }
        sizes = [simulate_size(project, bucket, t) for t in range(30)]
        history += make_daily_snapshots(
            "2025-01-01", sizes, project=f"p{project}", bucket=f"b{bucket}", **labels
        )
    exports = itertools.product(["2025-01-03", "2025-01-26"], ["Standard", "Archive"])
    pricing = [
        sku(f"{name} Storage", ["r0", "r1"], [1.0], export) for export, name in exports
    ]
    pricing.append(sku("Archive Storage", ["r1"], [1.5], "2025-01-26"))

    usage_df = daily_usage(make_input_df(spark, HISTORY, history))
    periods_df = build_price_periods(make_input_df(spark, PRICING, pricing))
    root_causes = spikes.explain_spikes(
        compute_cost_at_historical_prices(usage_df, periods_df)
    ).collect()
    assert [
        (row.spike_date.day, *(row[column] for column in USAGE_KEY))
        for row in root_causes
    ] == [
        (17, "p2", "b0", "r0", "REGIONAL"),
        (21, "p4", "b1", "r1", "REGIONAL"),
        (21, "p3", None, None, None),
        (26, None, None, "r1", "ARCHIVE"),
    ]
    assert [row.explained_share for row in root_causes] == pytest.approx(
        [1.0, 0.6, 0.4, 1.0], abs=0.03
    )
