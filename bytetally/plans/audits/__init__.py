"""Audit plans for the price list, the snapshot history and the collector."""

from pyspark.sql import DataFrame, SparkSession

from bytetally.operators import audits, lookback, price_history, runs, sketches
from bytetally.operators.points import (
    deduplicate_readings,
    compute_feed_latency,
    decode_size_deliveries,
)
from bytetally.plans.cost import price_lookup
from bytetally.sources.inputs import ATTEMPTS, HISTORY, POINTS, POLLED_SERIES, PRICING


def sku_disposition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each SKU in the latest export is used in the price lookup, or which filter excludes it."""
    return audits.audit_sku_filters(PRICING.read(spark, data_dir))


def price_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs that were added, removed or repriced between consecutive exports."""
    return price_history.diff_price_exports(PRICING.read(spark, data_dir))


def unpriced_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the regions and storage classes in the history that have no price, with the cause and affected rows."""
    return audits.unpriced_usage(
        HISTORY.read(spark, data_dir), price_lookup(spark, data_dir)
    )


def duplicate_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates and observations with conflicting sizes, per project and day."""
    return audits.duplicate_snapshots(HISTORY.read(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a project has no snapshots, annotated with details from the run log."""
    return runs.find_collection_gaps(
        HISTORY.read(spark, data_dir), ATTEMPTS.read(spark, data_dir)
    )


def run_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collector run with its outcome, retries and last error."""
    return runs.summarize_runs(ATTEMPTS.read(spark, data_dir))


def collector_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize collector errors per day, including how often a retry recovered from each."""
    return runs.summarize_failure_causes(ATTEMPTS.read(spark, data_dir))


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed latency per day and region, to help schedule the collector run."""
    return compute_feed_latency(
        deduplicate_readings(decode_size_deliveries(POINTS.read(spark, data_dir)))
    )


def points_missed_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that were stale or missing in each successful run because of late-arriving points."""
    successful_runs = runs.get_successful_runs(ATTEMPTS.read(spark, data_dir))
    return lookback.count_points_missed_by_runs(
        successful_runs, decode_size_deliveries(POINTS.read(spark, data_dir))
    )


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate cardinality of each series label key and how often its value is blank."""
    return sketches.estimate_label_cardinality(POLLED_SERIES.read(spark, data_dir))
