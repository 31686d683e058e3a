"""Monitoring for the streaming collector: ingestion counts and health status per project."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, when

from bytetally.functions.choices import first_match
from bytetally.functions.metrics import LOOKBACK
from bytetally.jobs.merge import MergeOnReadTable, make_latest_batch_combiner
from bytetally.operators.skew import materialize_for_join
from bytetally.schemas import SIZE_METRIC
from bytetally.sources.snapshot_table import SnapshotTable
from bytetally.streaming.collector import IncrementalCollector

_COUNT_COLUMNS = ("poll_count", "retrieved_count", "inserted_count")
_TOTALS_SCHEMA = "poll_project STRING, poll_count BIGINT, retrieved_count BIGINT, inserted_count BIGINT"
_POLL_STATS_SCHEMA = (
    f"{_TOTALS_SCHEMA}, as_of TIMESTAMP, record_count BIGINT, first_error STRING"
)
_HEALTH_SCHEMA = f"""
    {_TOTALS_SCHEMA}, last_poll_at TIMESTAMP, last_success_at TIMESTAMP, failure_streak BIGINT, failing_since TIMESTAMP,
    last_error STRING, last_record_count BIGINT, batch_id BIGINT
"""


def _aggregate_poll_stats(polls: DataFrame) -> DataFrame:
    """Aggregate successful polls per project. Failures keep separate rows, as a late success may split a streak."""
    failed_at = when(col("first_error").isNotNull(), col("as_of")).alias("failed_at")
    return polls.groupBy("poll_project", failed_at, "first_error").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("as_of").alias("as_of"),
        max_by("record_count", "as_of").alias("record_count"),
    )


def _compute_health(poll_stats_df: DataFrame) -> DataFrame:
    as_of = col("as_of")
    is_failed = col("first_error").isNotNull()
    last_success_df = (
        poll_stats_df.filter(~is_failed)
        .groupBy("poll_project")
        .agg(F.max(as_of).alias("last_success_at"))
    )
    in_failure_streak = is_failed & coalesce(as_of > col("last_success_at"), lit(True))
    joined_df = poll_stats_df.join(
        materialize_for_join(last_success_df), "poll_project", "left"
    )
    return joined_df.groupBy("poll_project", "last_success_at").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max(as_of).alias("last_poll_at"),
        count_if(in_failure_streak).alias("failure_streak"),
        F.min(when(in_failure_streak, as_of)).alias("failing_since"),
        max_by("first_error", when(is_failed, as_of)).alias("last_error"),
        max_by("record_count", as_of).alias("last_record_count"),
    )


class CollectorHealthJob(IncrementalCollector):
    """Ingests polls and maintains one health row per project, independent of poll arrival order.

    A project's status is ``failing`` if a poll failed after its last success, ``silent`` if it has had no poll
    in the 24 hours up to ``evaluated_at``, and ``no_metrics`` if its latest poll returned no records.
    """

    def __init__(
        self,
        table: SnapshotTable,
        folder: str,
        evaluated_at: datetime,
        metric_type: str = SIZE_METRIC,
    ):
        if evaluated_at.tzinfo is None:
            raise ValueError("judged_at must have a time zone")
        super().__init__(table, folder, metric_type)
        self.judged_at = evaluated_at
        self.tallies = MergeOnReadTable(
            table.spark, f"{folder}/tallies", _POLL_STATS_SCHEMA, _aggregate_poll_stats
        )
        self.health = MergeOnReadTable(
            table.spark,
            f"{folder}/health",
            _HEALTH_SCHEMA,
            make_latest_batch_combiner(["poll_project"]),
        )

    def report(self, polls: DataFrame, batch_id: int) -> None:
        super().report(polls, batch_id)
        if not self.tallies.has_batch(batch_id):
            poll_counts_df = polls.withColumns(
                {"poll_count": lit(1), "retrieved_count": col("record_count")}
            )
            self.tallies.add(_aggregate_poll_stats(poll_counts_df), batch_id)
        if not self.health.has_batch(batch_id):
            changed_projects_df = materialize_for_join(
                polls.select("poll_project").distinct()
            )
            self.health.add(
                _compute_health(
                    self.tallies.read().join(
                        changed_projects_df, "poll_project", "left_semi"
                    )
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        status_rules = [
            (col("failure_streak") > 0, "failing"),
            (col("last_poll_at") < self.judged_at - LOOKBACK, "silent"),
            (col("last_record_count") == 0, "no_metrics"),
        ]
        status_df = self.health.merged().withColumn(
            "status", first_match(status_rules, "ok")
        )
        return status_df.drop("last_record_count", "batch_id")
