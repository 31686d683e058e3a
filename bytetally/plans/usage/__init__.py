"""Plans for storage usage and growth reports."""

from pyspark.sql import DataFrame, SparkSession

from bytetally.jobs.derived_tables import BucketSketches
from bytetally.operators import classes, growth, moves, points, reports, sketches
from bytetally.operators.usage import bucket_sizes, daily_usage
from bytetally.plans.cost import price_lookup
from bytetally.plans.workspace import Workspace
from bytetally.sources.inputs import HISTORY, POINTS


def latest_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots at the latest timestamp in the entire history, largest first."""
    return reports.latest_snapshot(HISTORY.read(spark, data_dir))


def latest_snapshot_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshots for each bucket, largest first."""
    return reports.latest_snapshot_per_bucket(HISTORY.read(spark, data_dir))


def storage_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average size per day and bucket name, most recent day first."""
    return reports.storage_growth(HISTORY.read(spark, data_dir))


def bucket_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's size change since its previous observation and week over week, with a 30-day average."""
    return growth.compute_size_changes(bucket_sizes(HISTORY.read(spark, data_dir)))


def gap_filled_daily_sizes(
    spark: SparkSession, data_dir: str, longest_carry: int = 7
) -> DataFrame:
    """Return daily sizes, forward-filling the gaps left by missed runs."""
    return growth.forward_fill_gaps(
        daily_usage(HISTORY.read(spark, data_dir)), longest_carry
    )


def storage_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each project's daily storage by class and compute the share in cold classes."""
    return classes.compute_class_mix(daily_usage(HISTORY.read(spark, data_dir)))


def bucket_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active, new, returning and churned buckets for each day."""
    return growth.bucket_turnover(HISTORY.read(spark, data_dir))


def unchanged_size_periods(
    spark: SparkSession, data_dir: str, min_observed_days: int = 14
) -> DataFrame:
    """Find long periods in which a bucket's size in a storage class stayed exactly the same."""
    return growth.find_unchanged_periods(
        daily_usage(HISTORY.read(spark, data_dir)), min_observed_days
    )


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a bucket's data moved to a colder storage class."""
    return classes.class_transitions(HISTORY.read(spark, data_dir))


def size_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 6.0, min_share: float = 0.25
) -> DataFrame:
    """Detect the days on which a bucket's size deviates sharply from its recent baseline."""
    return growth.size_anomalies(
        bucket_sizes(HISTORY.read(spark, data_dir)), deviations, min_share
    )


def bucket_growth_trend(
    spark: SparkSession, data_dir: str, horizon_days: int = 30
) -> DataFrame:
    """Fit a linear trend to each bucket's history and forecast its size."""
    return growth.fit_growth_trend(
        bucket_sizes(HISTORY.read(spark, data_dir)), horizon_days
    )


def bucket_move_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data moves between buckets and trace each chain back to its original bucket."""
    return moves.resolve_move_chains(
        moves.detect_bucket_moves(bucket_sizes(HISTORY.read(spark, data_dir)))
    )


def time_weighted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate irregularly spaced size readings into GiB-hours per bucket, class and day."""
    return points.time_weighted_usage(
        points.decode_size_deliveries(POINTS.read(spark, data_dir))
    )


def storage_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's daily cost of live, noncurrent and soft-deleted data."""
    deliveries_df = points.decode_size_deliveries(POINTS.read(spark, data_dir))
    return points.storage_type_breakdown(deliveries_df, price_lookup(spark, data_dir))


def approx_active_buckets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a sketch per day and region, and use the sketches to estimate daily and 30-day bucket counts."""
    sketch_table = BucketSketches(
        spark, Workspace(spark, work_dir).path("bucket_sketches")
    )
    sketch_table.add(HISTORY.read(spark, data_dir))
    return sketches.estimate_active_buckets(sketch_table.read())


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of stored size per day and class."""
    return sketches.estimate_size_quantiles(daily_usage(HISTORY.read(spark, data_dir)))
