"""Plans for storage prices and monthly cost rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bytetally.operators import estimates, price_history, pricing
from bytetally.operators.class_moves import StorageClassTerms, estimate_net_savings
from bytetally.operators.reports import build_cost_report, price_snapshots
from bytetally.operators.usage import daily_usage
from bytetally.plans.workspace import Workspace
from bytetally.sources.inputs import ACTIVITY, HISTORY, PRICING


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly price per GiB for each region and storage class."""
    return pricing.build_price_lookup(PRICING.read(spark, data_dir))


def daily_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the full history at the latest prices, grouped by day, project, region and storage class."""
    return build_cost_report(
        HISTORY.read(spark, data_dir), PRICING.read(spark, data_dir)
    )


def daily_cost_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's daily size and monthly rate at the latest prices."""
    return build_cost_report(
        HISTORY.read(spark, data_dir), PRICING.read(spark, data_dir), by_bucket=True
    )


def project_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's total daily size and monthly rate, alongside the sum of the cost report's maximums."""
    return estimates.project_cost_totals(
        daily_usage(HISTORY.read(spark, data_dir)), price_lookup(spark, data_dir)
    )


def priced_snapshots_for_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = date(2025, 2, 1),
    last_day: date | None = date(2025, 4, 30),
    work_dir: str | None = None,
) -> DataFrame:
    """Write the history partitioned by day, then read the partitions in a date range and price each snapshot."""
    table = Workspace(spark, work_dir).snapshot_table(HISTORY.read(spark, data_dir))
    return price_snapshots(
        table.scan(first_day, last_day), price_lookup(spark, data_dir)
    )


def cost_at_historical_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each day's usage at the price in effect on that day."""
    price_periods = price_history.build_price_periods(PRICING.read(spark, data_dir))
    return price_history.compute_cost_at_historical_prices(
        daily_usage(HISTORY.read(spark, data_dir)), price_periods
    )


def cost_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each project's daily change in monthly rate into growth, price changes, and added or removed storage."""
    return price_history.cost_change_breakdown(
        cost_at_historical_prices(spark, data_dir)
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of each list price change on each project's monthly rate."""
    price_periods = price_history.build_price_periods(PRICING.read(spark, data_dir))
    return price_history.price_change_impact(
        daily_usage(HISTORY.read(spark, data_dir)), price_periods
    )


def tiered_project_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each project's daily usage across all volume tiers, alongside the first-tier estimate."""
    price_candidates = pricing.get_latest_price_candidates(
        PRICING.read(spark, data_dir)
    )
    return estimates.compute_tiered_project_cost(
        daily_usage(HISTORY.read(spark, data_dir)), price_candidates
    )


def multi_region_cost_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower and upper bounds on the monthly rate of each project's multi-region storage."""
    price_candidates = pricing.get_latest_price_candidates(
        PRICING.read(spark, data_dir)
    )
    return estimates.multi_region_cost_range(
        daily_usage(HISTORY.read(spark, data_dir)), price_candidates
    )


def colder_class_savings(
    spark: SparkSession,
    data_dir: str,
    last_day: date = date(2025, 4, 30),
    days: int = 30,
    min_observed_days: int = 20,
) -> DataFrame:
    """Find storage whose size was stable for ``days`` days and estimate the monthly savings of a colder class."""
    snapshots = HISTORY.read(spark, data_dir)
    prices = price_lookup(spark, data_dir)
    return estimates.estimate_colder_class_savings(
        snapshots, prices, last_day, days, min_observed_days
    )


def net_colder_class_savings(
    spark: SparkSession,
    data_dir: str,
    last_day: date = date(2025, 4, 30),
    days: int = 30,
    months: int = 12,
    minimum_stay_days: Sequence[int] = StorageClassTerms().minimum_stay_days,
    fees_usd: Sequence[float] = StorageClassTerms().fees_usd,
) -> DataFrame:
    """Estimate the savings from moving to each colder class, net of transition, retrieval and early-deletion fees."""
    snapshots = HISTORY.read(spark, data_dir)
    activity = ACTIVITY.read(spark, data_dir)
    terms = StorageClassTerms(minimum_stay_days, fees_usd)
    return estimate_net_savings(
        snapshots,
        activity,
        price_lookup(spark, data_dir),
        last_day,
        days,
        months,
        terms,
    )


def early_deletion_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly fees for data removed from a cold class before its minimum storage duration elapsed."""
    return estimates.early_deletion_fees(
        daily_usage(HISTORY.read(spark, data_dir)), price_lookup(spark, data_dir)
    )
