"""Event-time window aggregations over the point feed. Counts include duplicate deliveries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    unix_micros,
    window,
)

from bytetally.functions.metrics import LOOKBACK
from bytetally.functions.times import duration_to_micros, shift, utc_date
from bytetally.functions.units import bytes_to_gib
from bytetally.jobs.merge import merge_into
from bytetally.schemas import BUCKET_KEY, PRICE_KEY, SIZE_METRIC
from bytetally.sources.scratch import materialize
from bytetally.sources.versioned_table import VersionedTable
from bytetally.streaming.job import SizeFeedJob

LATENESS_THRESHOLD = timedelta(hours=1)


class SlidingSizeStatsJob(SizeFeedJob):
    """Aggregates point counts, late counts and sizes per region and storage class in 24-hour windows with a 6-hour slide.

    This is a standard streaming aggregation. Its state grows by four rows a day per region and storage class,
    regardless of feed volume, so it can be retained indefinitely and late points are never dropped.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = LATENESS_THRESHOLD,
        metric_type: str = SIZE_METRIC,
    ):
        super().__init__(folder, metric_type)
        self.late_after = late_after
        schema = """
            window_start TIMESTAMP, region STRING, storage_class STRING,
            point_count BIGINT, late_count BIGINT, avg_gib DOUBLE, max_gib DOUBLE, window_date DATE
        """
        self.windows = VersionedTable(
            spark, f"{folder}/windows", schema, partition_by="window_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        grouped_by_window = (
            super()
            .prepare(stream_df)
            .groupBy(window("observed_at", "24 hours", "6 hours"), *PRICE_KEY)
        )
        stats_df = grouped_by_window.agg(
            count("*").alias("point_count"),
            count_if(col("received_at") > shift("observed_at", self.late_after)).alias(
                "late_count"
            ),
            bytes_to_gib(avg("total_bytes")).alias("avg_gib"),
            bytes_to_gib(F.max("total_bytes")).alias("max_gib"),
        )
        window_start = col("window.start")
        return stats_df.withColumns(
            {"window_start": window_start, "window_date": utc_date(window_start)}
        ).drop("window")

    @staticmethod
    def _keep_newest(df: DataFrame) -> DataFrame:
        # A window's point count only increases, so the row with the highest count is its latest update.
        latest_stats = F.max(
            struct("point_count", "late_count", "avg_gib", "max_gib")
        ).alias("stats")
        return (
            df.groupBy("window_start", "window_date", *PRICE_KEY)
            .agg(latest_stats)
            .select("*", "stats.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Merge replayed batches too: the merge is idempotent, and the batch must execute to commit the state store.
        merge_into(self.windows, batch_df, self._keep_newest, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().drop("window_date")


class ReportingSessionsJob(SizeFeedJob):
    """Sessionizes each bucket's points. Inactivity longer than ``gap`` ends a session.

    Sessions are partitioned by end date, so those that ended long before a batch's earliest point
    are not read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = LOOKBACK,
        metric_type: str = SIZE_METRIC,
    ):
        super().__init__(folder, metric_type)
        self.gap = gap
        schema = """
            gcp_project STRING, bucket_name STRING, session_start TIMESTAMP, session_end TIMESTAMP,
            point_count BIGINT, end_date DATE
        """
        self.sessions = VersionedTable(
            spark, f"{folder}/sessions", schema, partition_by="end_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df).select(*BUCKET_KEY, "observed_at")

    def _fragments(self, points_df: DataFrame) -> DataFrame:
        # Points in the same gap-length time slot always share a session, so pre-aggregate each bucket
        # to one row per slot before sorting, regardless of how many points it has.
        epoch_micros = unix_micros("observed_at")
        grouped_by_slot = points_df.groupBy(
            *BUCKET_KEY,
            (
                epoch_micros - pmod(epoch_micros, lit(duration_to_micros(self.gap)))
            ).alias("slot"),
        )
        return grouped_by_slot.agg(
            F.min("observed_at").alias("session_start"),
            F.max("observed_at").alias("session_end"),
            count("*").alias("point_count"),
        ).drop("slot")

    def _join_fragments(self, partial_sessions_df: DataFrame) -> DataFrame:
        bucket_window = Window.partitionBy(*BUCKET_KEY).orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partial_sessions_df.withColumn(
            "opens", col("session_start") > shift(max_previous_end, self.gap)
        )
        grouped_by_session = flagged_df.withColumn(
            "session", count_if("opens").over(bucket_window)
        ).groupBy(*BUCKET_KEY, "session")
        return grouped_by_session.agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("point_count").alias("point_count"),
        ).withColumn("end_date", utc_date("session_end"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.has_batch(batch_id):
            return
        partial_sessions_df, days = self._fragments(batch_df), self.sessions.days()
        if days:
            partial_sessions_df = materialize(partial_sessions_df)
            first_affected_day = partial_sessions_df.select(
                utc_date(shift(F.min("session_start"), -self.gap))
            ).first()[0]
            days = [
                day
                for day in days
                if first_affected_day is not None and day >= first_affected_day
            ]
            partial_sessions_df = partial_sessions_df.unionByName(
                self.sessions.read(days).drop("end_date")
            )
        self.sessions.replace(self._join_fragments(partial_sessions_df), days, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_date")
