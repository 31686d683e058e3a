"""Tables derived from the snapshot history and the price list, and the jobs that maintain them.

Every update is a single atomic overwrite, so each job can be interrupted at any point and safely rerun.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bytetally.functions.times import utc_date
from bytetally.jobs.merge import merge_into
from bytetally.jobs.writer import append_new_snapshots, quarantine_invalid
from bytetally.operators.growth import compute_weekly_rollup
from bytetally.operators.history import get_current_sizes, merge_current_sizes
from bytetally.operators.points import READING_KEY, flatten_points
from bytetally.operators.price_history import extend_price_periods, build_price_periods
from bytetally.operators.repair import repair_labels
from bytetally.operators.reports import compute_daily_cost, price_snapshots
from bytetally.operators.sketches import build_bucket_sketches, merge_bucket_sketches
from bytetally.operators.usage import daily_usage, filter_by_date_range
from bytetally.operators.validation import filter_invalid_records, filter_valid_records
from bytetally.schemas import (
    DAY_COLUMN,
    PRICE_COLUMN,
    SERIES_LABELS_SCHEMA,
    SIZE_METRIC,
    SNAPSHOTS_SCHEMA,
)
from bytetally.sources.days import collect_distinct_days, build_day_filter
from bytetally.sources.scratch import write_report
from bytetally.sources.snapshot_table import SnapshotTable
from bytetally.sources.versioned_table import VersionedTable


class CurrentSizes(VersionedTable):
    """Latest size per usage key (project, bucket, region and storage class)."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            gcp_project STRING, bucket_name STRING, region STRING, storage_class STRING,
            observed_at TIMESTAMP, total_bytes DOUBLE, merge_result STRING
        """
        super().__init__(spark, path, schema)

    def build(self, snapshots_df: DataFrame) -> None:
        """Initialize the table from the valid rows of a snapshot history."""
        self.replace(get_current_sizes(filter_valid_records(snapshots_df)))

    def merge(self, records_df: DataFrame, report_dir: str) -> None:
        """Upsert new, late-arriving and duplicate records, quarantining invalid ones."""
        self.replace(
            merge_current_sizes(self.read(), quarantine_invalid(records_df, report_dir))
        )


class RepairedHistory(VersionedTable):
    """Cleaned copy of the history, partitioned by day. Can be used in place of the snapshot table in any report."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{SNAPSHOTS_SCHEMA}, repaired_columns ARRAY<STRING>, {DAY_COLUMN} DATE",
            partition_by=DAY_COLUMN,
        )

    def publish(
        self, snapshots_df: DataFrame, report_dir: str, max_distance_days: int = 3
    ) -> DataFrame:
        """Overwrite the table with the snapshots that are valid after repair. Quarantine and return the rest."""
        repaired_df = repair_labels(snapshots_df, max_distance_days)
        clean_df = repaired_df.filter("was_sound")
        repair_attempted_df = repaired_df.filter(~col("was_sound"))
        quarantined_df = write_report(
            filter_invalid_records(repair_attempted_df).drop("was_sound"),
            f"{report_dir}/quarantine",
        )
        self.replace(clean_df.unionByName(filter_valid_records(repair_attempted_df)))
        return quarantined_df


class CostTable(VersionedTable):
    """Daily cost report per project. ``refreshed`` flags the days recomputed since the last full build."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"""
            {DAY_COLUMN} DATE, gcp_project STRING, gibibytes DOUBLE, monthly_cost_usd DOUBLE,
            region STRING, storage_class STRING, refreshed BOOLEAN
        """
        super().__init__(spark, path, schema, partition_by=DAY_COLUMN)

    def build(self, snapshots_df: DataFrame, prices_df: DataFrame) -> None:
        """Rebuild all partitions. Required for the initial load and whenever prices change."""
        self.replace(
            compute_daily_cost(price_snapshots(snapshots_df, prices_df)).withColumn(
                "refreshed", lit(False)
            )
        )

    def refresh(
        self,
        records_df: DataFrame,
        history: SnapshotTable,
        prices_df: DataFrame,
        report_dir: str,
    ) -> None:
        """Append valid records to the history and recompute the affected partitions, leaving the others untouched."""
        valid_df = quarantine_invalid(records_df, report_dir)
        append_new_snapshots(valid_df, history, report_dir)
        # Derive the days from the input rather than the appended rows, so a rerun still refreshes them.
        affected_days = collect_distinct_days(valid_df, utc_date("observed_at"))
        cost_df = compute_daily_cost(
            price_snapshots(
                history.scan().filter(build_day_filter(affected_days)), prices_df
            )
        )
        self.replace(cost_df.withColumn("refreshed", lit(True)), affected_days)


class PriceHistory(VersionedTable):
    """Prices per region and storage class, with validity periods (SCD Type 2)."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"region STRING, storage_class STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, {PRICE_COLUMN} DOUBLE"
        super().__init__(spark, path, schema)

    def merge(self, pricing_df: DataFrame) -> None:
        """Merge the pricing exports that are newer than the table's data. The first call loads all exports."""
        self.replace(
            build_price_periods(pricing_df)
            if self.is_new()
            else extend_price_periods(self.read(), pricing_df)
        )


class WeeklyUsage(VersionedTable):
    """Weekly rollup with one row per usage key and week, for long-range charts."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            week_start DATE, gcp_project STRING, bucket_name STRING, region STRING, storage_class STRING,
            observed_days INT, first_gib DOUBLE, last_gib DOUBLE, min_gib DOUBLE, max_gib DOUBLE, avg_gib DOUBLE
        """
        super().__init__(spark, path, schema, partition_by="week_start")

    def roll_up(self, snapshots_df: DataFrame, since: date | None = None) -> None:
        """Overwrite the weekly partitions covered by ``snapshots_df``, starting from the week of ``since`` if set."""
        start_date = None if since is None else since - timedelta(days=since.weekday())
        self.replace(
            compute_weekly_rollup(
                daily_usage(filter_by_date_range(snapshots_df, start_date, None))
            ),
            days=[],
        )


class PointHistory(VersionedTable):
    """Deduplicated history of the data points returned by all polls."""

    def __init__(self, spark: SparkSession, path: str, metric_type: str = SIZE_METRIC):
        schema = f"""
            {SERIES_LABELS_SCHEMA}, observed_at TIMESTAMP, total_bytes DOUBLE,
            copies BIGINT, first_polled_at TIMESTAMP, {DAY_COLUMN} DATE
        """
        super().__init__(spark, path, schema, partition_by=DAY_COLUMN)
        self.metric_type = metric_type

    def _points(self, series_df: DataFrame) -> DataFrame:
        return flatten_points(series_df, self.metric_type).withColumn(
            DAY_COLUMN, utc_date("observed_at")
        )

    def build(self, series_df: DataFrame) -> None:
        """Rebuild the table from all polls."""
        self.replace(self._points(series_df))

    def add_polls(self, series_df: DataFrame, load_number: int) -> None:
        """Upsert the points from new polls. Load numbers must increase; replaying the last load is a no-op."""

        def merge_duplicates(points_df: DataFrame) -> DataFrame:
            return points_df.groupBy(*READING_KEY, DAY_COLUMN).agg(
                F.max("total_bytes").alias("total_bytes"),
                F.sum("copies").alias("copies"),
                F.min("first_polled_at").alias("first_polled_at"),
            )

        if not self.has_batch(load_number):
            merge_into(self, self._points(series_df), merge_duplicates, load_number)


class BucketSketches(VersionedTable):
    """Cardinality sketches per region and day, for estimating distinct bucket counts over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{DAY_COLUMN} DATE, region STRING, sketch BINARY"
        )

    def add(self, snapshots_df: DataFrame) -> None:
        """Merge new or late-arriving snapshots. Previously added snapshots are not double-counted."""
        merge_into(self, build_bucket_sketches(snapshots_df), merge_bucket_sketches)
