"""Base classes for streaming jobs: checkpointing, triggers and an idempotent sink."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bytetally.operators.points import decode_size_deliveries
from bytetally.schemas import SIZE_METRIC
from bytetally.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder. Restart it on that folder to resume."""

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent: the batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``, or with ``availableNow`` by default."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the checkpoint, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class SizeFeedJob(StreamJob, ABC):
    """A streaming job that processes the decoded size metric deliveries from the point feed."""

    def __init__(self, folder: str, metric_type: str = SIZE_METRIC):
        super().__init__(folder)
        self.metric_type = metric_type

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_size_deliveries(stream_df, self.metric_type)
