"""Streaming collector that ingests polls from the landing folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from bytetally.functions.times import format_iso_timestamp
from bytetally.operators.polls import (
    get_accepted_records,
    validate_series,
    failed_polls,
    summarize_polls,
)
from bytetally.schemas import SIZE_METRIC
from bytetally.sources.scratch import materialize, write_if_absent
from bytetally.sources.snapshot_table import SnapshotTable
from bytetally.streaming.job import StreamJob

log = logging.getLogger(__name__)


class IncrementalCollector(StreamJob):
    """Ingests each new poll into the snapshot table exactly once, using the poll's own ``as_of``.

    A poll must land atomically: as one file, or as a folder that is renamed into the landing folder. A
    micro-batch reads all available files, so it sees every record of a poll before it writes any.
    ``exit_code`` is set to 1 once this instance has processed a failed poll.
    """

    def __init__(
        self, table: SnapshotTable, folder: str, metric_type: str = SIZE_METRIC
    ):
        super().__init__(folder)
        table.require()
        self.table = table
        self.metric_type = metric_type
        self.exit_code = 0

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_series(stream_df, self.metric_type)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        validated_df = materialize(batch_df)
        summary_df = summarize_polls(validated_df)
        write_if_absent(summary_df, f"{self.folder}/polls", f"batch={batch_id}")
        polls = spark.read.schema(summary_df.schema).parquet(
            f"{self.folder}/polls/batch={batch_id}"
        )
        # The query ID is persisted in the checkpoint, so multiple streams can write to the same table.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.table.append_once(
            get_accepted_records(validated_df, polls), f"{query_id}-{batch_id}"
        )
        self.report(polls, batch_id)

    def report(self, polls: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's record counts and failures from its stored poll summaries."""
        count_exprs = (
            coalesce(F.sum(name), lit(0)) for name in ("record_count", "inserted_count")
        )
        retrieved_count, inserted_count, failed_count = polls.select(
            *count_exprs, count("first_error")
        ).first()
        log.info(
            "batch %d: retrieved %d records, inserted %d rows",
            batch_id,
            retrieved_count,
            inserted_count,
        )
        if failed_count:
            self.exit_code = 1
            failures_df = failed_polls(polls).select(
                "poll_project", format_iso_timestamp("as_of"), "first_error"
            )
            for row in failures_df.toLocalIterator():
                log.warning("the poll of %s at %s failed and writes nothing: %s", *row)

    def result(self) -> DataFrame:
        return self.table.scan()

    def failed_polls(self) -> DataFrame:
        """Return all failed polls so far, each with its first error. Failed polls write no rows."""
        return failed_polls(self.table.spark.read.parquet(f"{self.folder}/polls"))
