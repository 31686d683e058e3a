"""Plans for table setup, repair and maintenance."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from bytetally.jobs.derived_tables import (
    CostTable,
    CurrentSizes,
    PriceHistory,
    RepairedHistory,
    WeeklyUsage,
)
from bytetally.jobs.recovery import DAILY_RUN_TIME, backfill, catch_up, recovered_table
from bytetally.jobs.writer import compact
from bytetally.operators.pricing import build_price_lookup
from bytetally.operators.skew import inline_or_materialize
from bytetally.plans.workspace import Workspace
from bytetally.schemas import DAY_COLUMN, SNAPSHOT_COLUMNS
from bytetally.sources.inputs import ATTEMPTS, HISTORY, POINTS, PRICING, STAGED
from bytetally.sources.snapshot_table import DEFAULT_TABLE


def snapshot_table_setup(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table: str = DEFAULT_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Create the snapshot table, load the history, rerun the idempotent setup and summarize each partition."""
    workspace = Workspace(spark, location, database)
    snapshot_table = workspace.snapshot_table(HISTORY.read(spark, data_dir), table)
    grouped_by_day = snapshot_table.create(workspace.folder).scan().groupBy(DAY_COLUMN)
    return grouped_by_day.agg(
        count("*").alias("row_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def backfill_missing_snapshots(
    spark: SparkSession,
    data_dir: str,
    run_time: time = DAILY_RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill missing snapshots by replaying the daily schedule over the point feed, and return the added rows."""
    workspace = Workspace(spark, work_dir)
    table = workspace.snapshot_table(HISTORY.read(spark, data_dir))
    backfilled_df = backfill(
        POINTS.read(spark, data_dir), table, workspace.reports, run_time
    )
    return backfilled_df.select(*SNAPSHOT_COLUMNS, DAY_COLUMN, "run_at")


def catch_up_failed_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover the snapshots of failed runs from the point feed and return the recovered rows."""
    workspace = Workspace(spark, work_dir)
    output_table = recovered_table(spark, workspace.path("recovered"))
    catch_up(
        ATTEMPTS.read(spark, data_dir),
        POINTS.read(spark, data_dir),
        output_table,
        workspace.reports,
    )
    return output_table.read().drop("run_date")


def upsert_current_sizes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the table of current sizes per usage key if it is new, upsert the staged records and return it."""
    workspace = Workspace(spark, work_dir)
    sizes_table = CurrentSizes(spark, workspace.path("current_sizes"))
    if sizes_table.is_new():
        sizes_table.build(HISTORY.read(spark, data_dir))
    sizes_table.merge(STAGED.read(spark, data_dir), workspace.reports)
    return sizes_table.read()


def compact_snapshot_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove exact duplicates from the snapshot table, compact each daily partition and return the table."""
    table = Workspace(spark, work_dir).snapshot_table(HISTORY.read(spark, data_dir))
    compact(table)
    return table.scan_counted()


def repair_snapshot_history(
    spark: SparkSession, data_dir: str, reach_days: int = 3, work_dir: str | None = None
) -> DataFrame:
    """Publish the history with normalized and recovered labels, and return it along with the quarantined rows."""
    workspace = Workspace(spark, work_dir)
    repaired_table = RepairedHistory(spark, workspace.path("repaired_history"))
    quarantined_df = repaired_table.publish(
        HISTORY.read(spark, data_dir), workspace.reports, reach_days
    ).drop("errors")
    valid_df = repaired_table.read().withColumn("is_valid", lit(True))
    return valid_df.unionByName(quarantined_df.withColumn("is_valid", lit(False))).drop(
        DAY_COLUMN
    )


def refresh_cost_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the daily cost table if it is new, refresh the days affected by staged records and return it."""
    workspace = Workspace(spark, work_dir)
    snapshot_table = workspace.snapshot_table(HISTORY.read(spark, data_dir))
    prices_df = inline_or_materialize(build_price_lookup(PRICING.read(spark, data_dir)))
    cost_table = CostTable(spark, workspace.path("daily_cost"))
    if cost_table.is_new():
        cost_table.build(snapshot_table.scan(), prices_df)
    cost_table.refresh(
        STAGED.read(spark, data_dir), snapshot_table, prices_df, workspace.reports
    )
    return cost_table.read()


def price_history_intervals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge all pricing exports into a price history table with validity intervals and return it."""
    price_history = PriceHistory(
        spark, Workspace(spark, work_dir).path("price_history")
    )
    price_history.merge(PRICING.read(spark, data_dir))
    return price_history.read()


def weekly_usage_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up the history into a table with one row per usage key and week, and return it."""
    weekly_table = WeeklyUsage(spark, Workspace(spark, work_dir).path("weekly_usage"))
    weekly_table.roll_up(HISTORY.read(spark, data_dir))
    return weekly_table.read()
