"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from bytetally.operators.sketches import (
    estimate_active_buckets,
    build_bucket_sketches,
    estimate_size_quantiles,
)
from bytetally.plans.audits import approx_label_cardinality
from bytetally.plans.usage import approx_active_buckets, approx_size_quantiles
from tests.compare import to_tuples, run_reference_sql
from tests.rows import parse_utc, day


def assert_estimates_match_exact(estimated, exact, num_key_columns: int) -> None:
    estimates_by_key = {
        row[:num_key_columns]: row[num_key_columns:] for row in to_tuples(estimated)
    }
    exact_by_key = {
        row[:num_key_columns]: row[num_key_columns:] for row in to_tuples(exact)
    }
    assert estimates_by_key.keys() == exact_by_key.keys()
    for key, expected in exact_by_key.items():
        assert estimates_by_key[key] == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_active_buckets_within_tolerance(spark, data_dir):
    assert_estimates_match_exact(
        approx_active_buckets(spark, data_dir),
        run_reference_sql(data_dir, "exact_active_buckets"),
        2,
    )


def test_approx_label_cardinality_within_tolerance(spark, data_dir):
    assert_estimates_match_exact(
        approx_label_cardinality(spark, data_dir),
        run_reference_sql(data_dir, "exact_label_cardinality"),
        5,
    )


def test_approx_size_quantiles_within_rank_error(spark, data_dir):
    groups = (
        run_reference_sql(data_dir, "daily_usage")
        .to_pandas()
        .groupby(["observation_date", "storage_class"])
    )
    estimates = to_tuples(approx_size_quantiles(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for date, storage_class, count, *quantiles, max_gib in estimates:
        values = np.sort(groups.get_group((date, storage_class)).gibibytes)
        assert (count, max_gib) == (len(values), values[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(values == quantile) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_sketches_stay_small_and_accurate_for_large_group(spark):
    count = 400_000
    usage_df = spark.range(count).select(
        lit(parse_utc("2025-03-01")).alias("observed_at"),
        lit(day("2025-03-01")).alias("observation_date"),
        *(
            lit("same").alias(name)
            for name in ("region", "gcp_project", "storage_class")
        ),
        col("id").cast("string").alias("bucket_name"),
        col("id").cast("double").alias("gibibytes"),
    )
    sketches = build_bucket_sketches(usage_df)
    assert len(sketches.first().sketch) < 20_000
    assert estimate_active_buckets(sketches).first().buckets_30d == pytest.approx(
        count, rel=0.05
    )
    relative_ranks = [
        value / count
        for value in estimate_size_quantiles(usage_df)
        .select("p50_gib", "p90_gib", "p99_gib")
        .first()
    ]
    assert relative_ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.005)
