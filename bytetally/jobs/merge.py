"""Upserts: copy-on-write for batch jobs, and merge-on-read for streams, whose changes are small and frequent."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from bytetally.sources.days import Day, collect_distinct_days
from bytetally.sources.scratch import materialize
from bytetally.sources.versioned_table import VersionedTable


def merge_into(
    table: VersionedTable,
    updates_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Upsert ``updates_df``, which must have one row per key, into a table, rewriting only the affected partitions.

    ``combine`` receives the union of the existing rows and the updates, and reduces it to one row per key.
    """
    if table.is_new():
        table.replace(updates_df, batch_id=batch_id)
        return
    affected_days = None
    if table.partition_by:
        updates_df = materialize(updates_df)
        affected_days = collect_distinct_days(updates_df, table.partition_by)
    existing_df = table.read(affected_days)
    table.replace(
        combine(updates_df.select(*existing_df.columns).unionByName(existing_df)),
        affected_days,
        batch_id,
    )


def make_latest_batch_combiner(
    key_columns: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that deduplicates by key, keeping the row with the highest ``batch_id``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key_columns).orderBy(desc("batch_id"))
        )
        return (
            df.withColumn("recency", row_number)
            .filter(col("recency") == 1)
            .drop("recency")
        )

    return deduplicate


class MergeOnReadTable(VersionedTable):
    """Table that appends updates and merges them on read, so each micro-batch writes only its own rows.

    ``combine`` reduces rows to one per key and must be associative. It is applied at read time, and is also used
    to compact a day partition once it has accumulated ``max_appends`` appends.
    """

    max_appends = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.combine = combine

    def merged(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the merged view with one row per key, optionally limited to the given days."""
        df = self.read(days)
        return self.combine(df).select(*df.columns) if self.days_appended_to() else df

    def add(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of updates, which must have one row per key, and populate the ``batch_id`` column."""
        if days_to_compact := self.days_appended_to(self.max_appends):
            self.replace(self.merged(days_to_compact), days_to_compact)
        self.append(
            updates_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
