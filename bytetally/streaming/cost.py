"""Streaming jobs that update costs incrementally.

Prices are fixed when a job is created. Existing rows are not repriced if it resumes with different prices,
so use a new folder when the price list changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from bytetally.functions.units import bytes_to_gib, monthly_cost
from bytetally.jobs.merge import MergeOnReadTable, make_latest_batch_combiner
from bytetally.operators.points import get_latest_size
from bytetally.operators.pricing import join_prices, materialize_prices
from bytetally.operators.reports import price_snapshots
from bytetally.operators.skew import materialize_for_join
from bytetally.operators.validation import filter_invalid_records, filter_valid_records
from bytetally.schemas import (
    DAY_COLUMN,
    USAGE_KEY,
    PRICE_COLUMN,
    SERIES_KEY,
    SIZE_METRIC,
)
from bytetally.sources.scratch import write_if_absent
from bytetally.streaming.job import SizeFeedJob, StreamJob
from bytetally.streaming.readings import READING_SCHEMA


class DailyCostJob(StreamJob):
    """Maintains each bucket's daily cost from streaming records, regardless of how late they arrive."""

    def __init__(self, prices_df: DataFrame, folder: str):
        super().__init__(folder)
        self.prices = materialize_prices(prices_df)
        schema = f"""
            {DAY_COLUMN} DATE, gcp_project STRING, bucket_name STRING, region STRING, storage_class STRING,
            gibibytes DOUBLE, monthly_cost_usd DOUBLE, record_count BIGINT
        """
        self.costs = MergeOnReadTable(
            prices_df.sparkSession,
            f"{folder}/daily_cost",
            schema,
            self._combine,
            DAY_COLUMN,
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(DAY_COLUMN, *USAGE_KEY).agg(
            F.max("gibibytes").alias("gibibytes"),
            F.max("monthly_cost_usd").alias("monthly_cost_usd"),
            F.sum("record_count").alias("record_count"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        write_if_absent(
            filter_invalid_records(batch_df),
            f"{self.folder}/quarantine",
            f"batch={batch_id}",
        )
        if not self.costs.has_batch(batch_id):
            priced_df = price_snapshots(
                filter_valid_records(batch_df), self.prices
            ).withColumn("record_count", lit(1))
            self.costs.add(self._combine(priced_df), batch_id)

    def result(self) -> DataFrame:
        return self.costs.merged()

    def quarantined(self) -> DataFrame:
        """Return all quarantined records with their validation errors."""
        return self.costs.spark.read.parquet(f"{self.folder}/quarantine")


class ProjectTotalsJob(SizeFeedJob):
    """Maintains each project's current storage and monthly cost, using the latest reading of each series.

    Totals for a changed project are recomputed from all of its series. Applying deltas instead would make
    rounding errors depend on arrival order.
    """

    def __init__(
        self, prices_df: DataFrame, folder: str, metric_type: str = SIZE_METRIC
    ):
        super().__init__(folder, metric_type)
        self.prices = materialize_prices(prices_df)
        schema = """
            gcp_project STRING, series_count BIGINT, unpriced_series BIGINT,
            gibibytes DOUBLE, monthly_cost_usd DOUBLE, newest_observed_at TIMESTAMP, batch_id BIGINT
        """
        spark = prices_df.sparkSession
        self.series = MergeOnReadTable(
            spark,
            f"{folder}/series",
            READING_SCHEMA,
            lambda df: get_latest_size(df, SERIES_KEY),
        )
        self.projects = MergeOnReadTable(
            spark,
            f"{folder}/projects",
            schema,
            make_latest_batch_combiner(["gcp_project"]),
        )

    def _totals(self, series_df: DataFrame) -> DataFrame:
        total_bytes = col("total_bytes")
        return (
            join_prices(series_df, self.prices)
            .groupBy("gcp_project")
            .agg(
                count("*").alias("series_count"),
                count_if(col(PRICE_COLUMN).isNull()).alias("unpriced_series"),
                F.sum(bytes_to_gib(total_bytes)).alias("gibibytes"),
                F.sum(monthly_cost(total_bytes, col(PRICE_COLUMN))).alias(
                    "monthly_cost_usd"
                ),
                F.max("observed_at").alias("newest_observed_at"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.series.has_batch(batch_id):
            self.series.add(get_latest_size(batch_df, SERIES_KEY), batch_id)
        if not self.projects.has_batch(batch_id):
            changed_projects_df = materialize_for_join(
                batch_df.select("gcp_project").distinct()
            )
            series_df = self.series.combine(
                self.series.read().join(changed_projects_df, "gcp_project", "left_semi")
            )
            self.projects.add(self._totals(series_df), batch_id)

    def result(self) -> DataFrame:
        return self.projects.merged().drop("batch_id")
