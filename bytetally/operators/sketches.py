"""Approximate aggregations using bounded-size sketches that can be merged across tasks and days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    unix_date,
    when,
    xxhash64,
)

from bytetally.functions.records import is_blank
from bytetally.functions.times import utc_date
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# A quantile's rank error is at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_gib": 0.5, "p90_gib": 0.9, "p99_gib": 0.99}


def _hll_sketch(value_hash: Column) -> Column:
    return hll_sketch_agg(value_hash, HLL_PRECISION_BITS)


def build_bucket_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct buckets per day and region."""
    valid_snapshots = snapshots.dropna(subset=["observed_at", "region", *BUCKET_KEY])
    by_day_and_region = valid_snapshots.groupBy(
        utc_date("observed_at").alias(DAY_COLUMN), "region"
    )
    return by_day_and_region.agg(_hll_sketch(xxhash64(*BUCKET_KEY)).alias("sketch"))


def merge_bucket_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches for each day and region. The union is idempotent, so duplicate sketches have no effect."""
    return sketches.groupBy(DAY_COLUMN, "region").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_buckets(sketches: DataFrame) -> DataFrame:
    """Estimate each region's daily and rolling 30-day distinct bucket counts, using only the sketches."""
    rolling_window = (
        Window.partitionBy("region").orderBy(unix_date(DAY_COLUMN)).rangeBetween(-29, 0)
    )
    return sketches.select(
        DAY_COLUMN,
        "region",
        hll_sketch_estimate("sketch").alias("buckets_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "buckets_30d"
        ),
    )


def estimate_size_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of usage sizes per day and storage class."""
    size_stats = usage.groupBy(DAY_COLUMN, "storage_class").agg(
        count("*").alias("value_count"),
        percentile_approx(
            "gibibytes", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("gibibytes").alias("max_gib"),
    )
    quantile_columns = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return size_stats.select(
        DAY_COLUMN, "storage_class", "value_count", *quantile_columns, "max_gib"
    )


def estimate_label_cardinality(series: DataFrame) -> DataFrame:
    """Return the entry count, blank count and approximate distinct value count for each metric and label key."""
    label_sources = stack(
        lit(2), lit("metric"), "metric.labels", lit("resource"), "resource.labels"
    )
    label_maps = series.select(
        col("metric.type").alias("metric_type"),
        label_sources.alias("label_source", "labels"),
    )
    entries = label_maps.select(
        "metric_type", "label_source", explode("labels").alias("label_key", "value")
    )
    value = col("value")
    # HLL sketches ignore empty strings, which count as values here, so hash the value first.
    value_sketch = _hll_sketch(when(value.isNotNull(), xxhash64(value)))
    return entries.groupBy("metric_type", "label_source", "label_key").agg(
        count("*").alias("entry_count"),
        count_if(is_blank(value)).alias("blank_count"),
        hll_sketch_estimate(value_sketch).alias("distinct_values"),
    )
