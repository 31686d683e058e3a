"""Plans for estimated and billed spend per calendar month."""

from pyspark.sql import DataFrame, SparkSession

from bytetally.jobs.statements import DEFAULT_DAYS_TO_CLOSE, BillingStatements
from bytetally.operators import billing, spend
from bytetally.operators.budgets import budget_alerts
from bytetally.operators.usage import daily_usage
from bytetally.plans.cost import price_lookup
from bytetally.plans.workspace import Workspace
from bytetally.sources.inputs import BILL, BUDGETS, HISTORY, PRICING


def _load_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.compute_daily_spend(
        daily_usage(HISTORY.read(spark, data_dir)), price_lookup(spark, data_dir)
    )


def monthly_spend_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's spend per calendar month, for chargeback."""
    return spend.monthly_spend_by_bucket(_load_daily_spend(spark, data_dir))


def project_month_to_date_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's daily spend, month-to-date total and month-end projection at the current rate."""
    return spend.compute_project_month_to_date(_load_daily_spend(spark, data_dir))


def project_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest day in each month on which a project's projected spend exceeded its budget."""
    return budget_alerts(
        project_month_to_date_spend(spark, data_dir), BUDGETS.read(spark, data_dir)
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly usage, spend and bucket counts, with subtotals by project, region and storage class."""
    return spend.spend_cube(_load_daily_spend(spark, data_dir))


def top_buckets_per_project(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top buckets by spend per project and month, with their share of the project's spend."""
    return spend.top_buckets_per_project(monthly_spend_by_bucket(spark, data_dir), top)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all billable buckets by monthly spend, with their cumulative share of total spend."""
    return spend.compute_spend_concentration(monthly_spend_by_bucket(spark, data_dir))


def allocate_billed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate charges billed only at the project level across the project's buckets."""
    return billing.allocate_billed_cost(
        BILL.read(spark, data_dir), monthly_spend_by_bucket(spark, data_dir)
    )


def reconcile_estimate_with_bill(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile each project's estimated monthly storage spend with the billed amount."""
    return billing.reconcile_with_bill(
        BILL.read(spark, data_dir), _load_daily_spend(spark, data_dir), tolerance
    )


def unobserved_billed_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buckets billed for days the collector missed, with the cost of those days."""
    return billing.unobserved_charges(
        BILL.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )


def multi_region_billed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use billing data to infer each multi-region bucket's actual storage class and whether it is dual-region."""
    snapshots, line_items, pricing = (
        table.read(spark, data_dir) for table in (HISTORY, BILL, PRICING)
    )
    return billing.multi_region_billed_class(snapshots, line_items, pricing)


def monthly_billing_close(
    spark: SparkSession,
    data_dir: str,
    days_to_close: int = DEFAULT_DAYS_TO_CLOSE,
    work_dir: str | None = None,
) -> DataFrame:
    """Close the bill into immutable monthly statements per bucket, posting late line items to the next open month."""
    statements = BillingStatements(
        spark, Workspace(spark, work_dir).path("statements"), days_to_close
    )
    statements.close(BILL.read(spark, data_dir))
    return statements.read()
