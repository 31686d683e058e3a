"""Core reports over the raw snapshot history: daily cost, latest sizes and growth.

The history is not cleaned first. Null keys form their own groups and invalid sizes propagate to the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, desc_nulls_last

from bytetally.functions.units import bytes_to_gib, monthly_cost
from bytetally.operators.pricing import (
    MaterializedPrices,
    join_prices,
    build_price_lookup,
)
from bytetally.operators.skew import sort_with_salt, materialize_for_join
from bytetally.operators.usage import observation_day
from bytetally.schemas import (
    BUCKET_KEY,
    DAY_COLUMN,
    USAGE_KEY,
    PRICE_COLUMN,
    PRICE_KEY,
    SNAPSHOT_COLUMNS,
)


def price_snapshots(
    snapshots: DataFrame, prices: DataFrame | MaterializedPrices
) -> DataFrame:
    """Add the day, price, size in GiB and monthly cost to each snapshot."""
    size = col("total_bytes")
    return join_prices(snapshots, prices).select(
        *SNAPSHOT_COLUMNS,
        observation_day(snapshots),
        PRICE_COLUMN,
        bytes_to_gib(size).alias("gibibytes"),
        monthly_cost(size, col(PRICE_COLUMN)).alias("monthly_cost_usd"),
    )


def _get_daily_peaks(
    priced_snapshots: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    measures = ("gibibytes", "monthly_cost_usd")
    peaks = priced_snapshots.groupBy(DAY_COLUMN, *key_columns, *PRICE_KEY).agg(
        *(F.max(name).alias(name) for name in measures)
    )
    return peaks.select(DAY_COLUMN, *key_columns, *measures, *PRICE_KEY)


def compute_daily_cost(priced_snapshots: DataFrame) -> DataFrame:
    """Return the peak size and cost per day, project, region and class. This is a maximum, not a project total."""
    return _get_daily_peaks(priced_snapshots, ["gcp_project"])


def compute_daily_cost_by_bucket(priced_snapshots: DataFrame) -> DataFrame:
    """Return each bucket's cost time series: the peak size and cost per day, bucket, region and class."""
    return _get_daily_peaks(priced_snapshots, BUCKET_KEY)


def sort_cost_report(report: DataFrame) -> DataFrame:
    """Sort by day ascending, then by cost descending with unpriced rows last.

    The report's key breaks ties, which spreads equal costs across tasks and allows filter pushdown below the sort.
    """
    key_columns = [name for name in USAGE_KEY if name in report.columns]
    return report.orderBy(
        asc_nulls_first(DAY_COLUMN), desc_nulls_last("monthly_cost_usd"), *key_columns
    )


def build_cost_report(
    snapshots: DataFrame, pricing: DataFrame, by_bucket: bool = False
) -> DataFrame:
    """Build the sorted cost report for the full history at the latest prices, per project or per bucket."""
    priced_snapshots = price_snapshots(snapshots, build_price_lookup(pricing))
    return sort_cost_report(
        compute_daily_cost_by_bucket(priced_snapshots)
        if by_bucket
        else compute_daily_cost(priced_snapshots)
    )


def _sort_by_size_desc(snapshots: DataFrame, *key_columns: str) -> DataFrame:
    size = bytes_to_gib(col("total_bytes")).alias("total_gb")
    sizes = snapshots.select(
        *key_columns, "storage_class", "region", size, "observed_at"
    )
    return sort_with_salt(sizes, desc_nulls_last("total_gb"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots at the latest timestamp in the history, largest first.

    If the history is partitioned by day, the latest day comes from the partition column and other days are pruned.
    """
    if DAY_COLUMN in snapshots.columns:
        snapshots = snapshots.filter(
            col(DAY_COLUMN) == snapshots.select(F.max(DAY_COLUMN)).first()[0]
        )
    latest_timestamp = snapshots.select(F.max("observed_at")).scalar()
    return _sort_by_size_desc(
        snapshots.filter(col("observed_at") == latest_timestamp), "bucket_name"
    )


def latest_snapshot_per_bucket(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshots for each bucket, including ties and duplicates, largest first.

    Uses an aggregate and a semi-join because a rank window would send all of a bucket's ties to one task.
    """
    latest_timestamps = (
        snapshots.groupBy(*BUCKET_KEY)
        .agg(F.max("observed_at"))
        .toDF("_project", "_bucket", "_newest")
    )
    is_latest = (
        col("gcp_project").eqNullSafe(col("_project"))
        & col("bucket_name").eqNullSafe(col("_bucket"))
        & (col("observed_at") == col("_newest"))
    )
    latest = snapshots.join(
        materialize_for_join(latest_timestamps), is_latest, "left_semi"
    )
    # A sort reads its input twice, first to sample it. Shuffling beforehand avoids rescanning the full history.
    return _sort_by_size_desc(latest.hint("rebalance"), *BUCKET_KEY)


def storage_growth(snapshots: DataFrame) -> DataFrame:
    """Return the average snapshot size per day and bucket name, sorted by day and then size, both descending."""
    by_day = snapshots.groupBy(observation_day(snapshots).alias("date"), "bucket_name")
    avg_sizes = by_day.agg(bytes_to_gib(avg("total_bytes")).alias("avg_gb"))
    return avg_sizes.orderBy(
        desc_nulls_last("date"), desc_nulls_last("avg_gb"), "bucket_name"
    )
