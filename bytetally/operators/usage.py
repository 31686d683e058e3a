"""Cleaned daily views of the snapshot history, shared by the downstream analyses."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, lit, sort_array

from bytetally.functions.times import utc_date
from bytetally.functions.units import (
    bytes_to_gib,
    is_valid_size,
    normalize_negative_zero,
)
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN, USAGE_KEY


def observation_day(snapshots: DataFrame) -> Column:
    """Return each snapshot's UTC date, using the partition column if present to allow partition pruning."""
    return (
        col(DAY_COLUMN)
        if DAY_COLUMN in snapshots.columns
        else utc_date("observed_at").alias(DAY_COLUMN)
    )


def filter_by_date_range(
    snapshots: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter snapshots to an inclusive range of UTC dates. A bound of ``None`` leaves that end open.

    The predicates compare stored columns with literals, which allows row group skipping and, if the
    DataFrame has the partition column, partition pruning.
    """
    has_partition_col = DAY_COLUMN in snapshots.columns
    if first_day is not None:
        timestamp_filter = col("observed_at") >= datetime.combine(
            first_day, time(), UTC
        )
        snapshots = snapshots.filter(
            col(DAY_COLUMN) >= first_day if has_partition_col else timestamp_filter
        )
    if last_day is not None:
        timestamp_filter = col("observed_at") < datetime.combine(
            last_day + timedelta(days=1), time(), UTC
        )
        snapshots = snapshots.filter(
            col(DAY_COLUMN) <= last_day if has_partition_col else timestamp_filter
        )
    return snapshots


def get_usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the usage key, ``observation_date`` and ``gibibytes`` of complete snapshots with a valid size."""
    for column in ("observed_at", *USAGE_KEY):
        snapshots = snapshots.filter(col(column).isNotNull())
    size_bytes = col("total_bytes")
    return snapshots.filter(is_valid_size(size_bytes)).select(
        *USAGE_KEY,
        observation_day(snapshots),
        normalize_negative_zero(bytes_to_gib(size_bytes)).alias("gibibytes")
    )


def daily_usage(snapshots: DataFrame) -> DataFrame:
    """Compute the maximum size per usage key and observed day, as ``gibibytes``.

    Partial aggregation removes duplicates before the shuffle. The result has at most one row per usage key and
    day, regardless of the snapshot count, so downstream windows by usage key or bucket are safe from skew.
    """
    return (
        get_usable_snapshots(snapshots)
        .groupBy(*USAGE_KEY, DAY_COLUMN)
        .agg(F.max("gibibytes").alias("gibibytes"))
    )


def bucket_sizes(snapshots: DataFrame) -> DataFrame:
    """Compute each bucket's size per observed day across all regions and storage classes, as ``size_gib``.

    The result is partitioned by bucket, so per-bucket windows and aggregates need no further shuffle.
    The few sizes per bucket and day are summed in sorted order, so the floating-point total is deterministic.
    """
    total_gib = aggregate(
        sort_array(collect_list("gibibytes")), lit(0.0), lambda acc, size: acc + size
    )
    usage_by_bucket = daily_usage(snapshots).repartition(*BUCKET_KEY)
    return usage_by_bucket.groupBy(*BUCKET_KEY, DAY_COLUMN).agg(
        total_gib.alias("size_gib")
    )
