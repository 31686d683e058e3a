"""Streaming jobs that maintain one row per reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from bytetally.functions.times import utc_date
from bytetally.jobs.merge import MergeOnReadTable
from bytetally.operators.points import (
    READING_KEY,
    deduplicate_readings,
    decode_size_and_count_deliveries,
)
from bytetally.schemas import (
    COUNT_METRIC,
    DAY_COLUMN,
    SERIES_LABELS_SCHEMA,
    SIZE_METRIC,
)
from bytetally.streaming.job import SizeFeedJob, StreamJob

READING_SCHEMA = f"{SERIES_LABELS_SCHEMA}, observed_at TIMESTAMP, total_bytes DOUBLE"


class DeduplicateReadingsJob(SizeFeedJob):
    """Deduplicates the at-least-once point feed into one size reading per series and timestamp."""

    def __init__(
        self, spark: SparkSession, folder: str, metric_type: str = SIZE_METRIC
    ):
        super().__init__(folder, metric_type)
        schema = f"{READING_SCHEMA}, first_received_at TIMESTAMP, {DAY_COLUMN} DATE"
        self.readings = MergeOnReadTable(
            spark, f"{folder}/readings", schema, self._combine, partition_by=DAY_COLUMN
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        deliveries_df = df.withColumnRenamed("first_received_at", "received_at")
        return deduplicate_readings(deliveries_df).withColumn(
            DAY_COLUMN, utc_date("observed_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.readings.has_batch(batch_id):
            self.readings.add(self._combine(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.readings.merged().drop(DAY_COLUMN)


class MeanObjectSizeJob(StreamJob):
    """Computes mean object size by pairing each size reading with the object count for its series and timestamp.

    Each metric is upserted into its own column of the same row, so the first to arrive is retained
    indefinitely. A stream-stream join could only do that by keeping the full history as state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size_metric: str = SIZE_METRIC,
        count_metric: str = COUNT_METRIC,
    ):
        super().__init__(folder)
        self.size_metric = size_metric
        self.count_metric = count_metric
        schema = f"{READING_SCHEMA}, object_count BIGINT, {DAY_COLUMN} DATE"
        self.pairs = MergeOnReadTable(
            spark, f"{folder}/pairs", schema, self._combine, partition_by=DAY_COLUMN
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_size_and_count_deliveries(
            stream_df, self.size_metric, self.count_metric
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        pairs_df = df.groupBy(*READING_KEY).agg(
            *(F.max(name).alias(name) for name in ("total_bytes", "object_count"))
        )
        return pairs_df.withColumn(DAY_COLUMN, utc_date("observed_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.pairs.has_batch(batch_id):
            self.pairs.add(self._combine(batch_df), batch_id)

    def result(self) -> DataFrame:
        readings_df = (
            self.pairs.merged().filter(col("total_bytes").isNotNull()).drop(DAY_COLUMN)
        )
        return readings_df.withColumn(
            "mean_object_bytes", try_divide("total_bytes", "object_count")
        )
