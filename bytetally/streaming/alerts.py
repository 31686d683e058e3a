"""Alerts on sharp size increases or decreases between consecutive readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from bytetally.functions.times import epoch_hour, utc_date
from bytetally.functions.units import BYTES_PER_GIB
from bytetally.jobs.merge import MergeOnReadTable, make_latest_batch_combiner
from bytetally.operators.points import READING_KEY
from bytetally.operators.skew import materialize_for_join, with_lag
from bytetally.schemas import DAY_COLUMN, SERIES_KEY, SIZE_METRIC
from bytetally.sources.scratch import materialize
from bytetally.streaming.job import SizeFeedJob
from bytetally.streaming.readings import READING_SCHEMA

_LINKED_READING_SCHEMA = (
    f"{READING_SCHEMA}, previous_at TIMESTAMP, previous_bytes DOUBLE"
)
_MAX_TIMESTAMP = "9999-12-31T00:00:00Z"


class SizeJumpAlertsJob(SizeFeedJob):
    """Maintains the active alerts. A late or revised reading may add, update or retract alerts.

    Each reading is stored as a link: a row that also holds the previous reading. Every series ends in a
    sentinel link with a null size and the maximum timestamp. A new reading's predecessor may be years old,
    but the link that references it is never in a partition before the new reading's date, so a batch only
    scans partitions from its earliest date onward. It recomputes each series' links from that series'
    earliest incoming reading and writes only the links that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: float = BYTES_PER_GIB,
        min_share: float = 0.5,
        metric_type: str = SIZE_METRIC,
    ):
        super().__init__(folder, metric_type)
        self.min_bytes = min_bytes
        self.min_share = min_share
        schema = f"{_LINKED_READING_SCHEMA}, batch_id BIGINT, {DAY_COLUMN} DATE"
        combiner = make_latest_batch_combiner(READING_KEY)
        self.links = MergeOnReadTable(
            spark, f"{folder}/links", schema, combiner, partition_by=DAY_COLUMN
        )
        self.alerts = MergeOnReadTable(
            spark,
            f"{folder}/alerts",
            f"{schema}, direction STRING",
            combiner,
            partition_by=DAY_COLUMN,
        )

    @staticmethod
    def _both(
        first: tuple[Column, Column], second: tuple[Column, Column]
    ) -> list[Column | str]:
        """Return select expressions that unpivot two (timestamp, size) pairs into two rows of the same series."""
        return [
            *SERIES_KEY,
            stack(lit(2), *first, *second).alias("observed_at", "total_bytes"),
        ]

    @staticmethod
    def _link(deliveries_df: DataFrame) -> DataFrame:
        readings_df = deliveries_df.groupBy(*READING_KEY).agg(
            F.max("total_bytes").alias("total_bytes")
        )
        observed_at = col("observed_at")
        previous = struct(
            observed_at.alias("previous_at"), col("total_bytes").alias("previous_bytes")
        )
        linked_df = with_lag(
            readings_df,
            SERIES_KEY,
            epoch_hour(observed_at),
            observed_at,
            "previous",
            previous,
        )
        return linked_df.select(
            *READING_KEY,
            "total_bytes",
            "previous.*",
            utc_date(observed_at).alias(DAY_COLUMN),
        )

    def _changed_links(self, incoming_df: DataFrame) -> DataFrame:
        """Return the links that the incoming readings insert or update."""
        earliest_df = incoming_df.groupBy(struct(*SERIES_KEY).alias("series")).agg(
            F.min("observed_at").alias("since")
        )
        earliest_df = materialize_for_join(earliest_df)
        first_day = earliest_df.select(utc_date(F.min("since"))).first()[0] or date.max
        is_affected = (struct(*SERIES_KEY) == col("series")) & (
            col("observed_at") >= col("since")
        )

        recent_df = self.links.read(
            day for day in self.links.days() if day >= first_day
        )
        stored_links_df = materialize(
            self.links.combine(
                recent_df.join(earliest_df, is_affected, "left_semi")
            ).drop("batch_id")
        )
        reading_cols = self._both(
            (col("observed_at"), col("total_bytes")),
            (col("previous_at"), col("previous_bytes")),
        )
        stored_readings_df = stored_links_df.select(*reading_cols).filter(
            col("observed_at").isNotNull()
        )
        return (
            self._link(incoming_df.unionByName(stored_readings_df))
            .join(earliest_df, is_affected, "left_semi")
            .subtract(stored_links_df)
        )

    def _update_links(self, batch_df: DataFrame, batch_id: int) -> None:
        sentinel = lit(_MAX_TIMESTAMP).cast("timestamp"), lit(None).cast("double")
        incoming_df = batch_df.select(
            *self._both((col("observed_at"), col("total_bytes")), sentinel)
        )
        changed_df = (
            self._link(incoming_df)
            if self.links.is_new()
            else self._changed_links(materialize(incoming_df.distinct()))
        )
        self.links.add(changed_df, batch_id)

    def _update_alerts(self, batch_id: int) -> None:
        """Check the batch's links against the thresholds. Retractions are stored as tombstones with a null direction."""
        delta_bytes = col("total_bytes") - col("previous_bytes")
        is_jump = (F.abs(delta_bytes) >= self.min_bytes) & (
            F.abs(delta_bytes) >= self.min_share * col("previous_bytes")
        )
        direction = when(is_jump, when(delta_bytes > 0, "up").otherwise("down"))
        days = self.links.last_written_days()
        evaluated_df = (
            self.links.read(days)
            .filter(col("batch_id") == batch_id)
            .withColumn("direction", direction)
        )
        retracted_df = evaluated_df.filter("direction IS NULL").join(
            self.alerts.read(days), list(READING_KEY), "left_semi"
        )
        self.alerts.add(
            evaluated_df.filter("direction IS NOT NULL").unionByName(retracted_df),
            batch_id,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.links.has_batch(batch_id):
            self._update_links(batch_df, batch_id)
        if not self.alerts.has_batch(batch_id):
            self._update_alerts(batch_id)

    def result(self) -> DataFrame:
        return (
            self.alerts.merged()
            .filter("direction IS NOT NULL")
            .drop(DAY_COLUMN, "batch_id")
        )
