"""Skew-resistant helpers for joins, sorts and windows where one key accounts for a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    octet_length,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampType

from bytetally.sources.scratch import materialize

MAX_INLINE_ROWS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20
COPIES_PER_CHUNK = 100_000
# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_TASK_FRACTION = 0.1
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: a fixed cost per column plus the length of string and nested values."""
    var_width_cols = [
        f.name
        for f in df.schema
        if not isinstance(f.dataType, NumericType | DateType | TimestampType)
    ]
    byte_lengths = (
        coalesce(octet_length(df[name].cast("string")), lit(0))
        for name in var_width_cols
    )
    return sum(byte_lengths, lit(16 * len(df.columns)))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it only if its measured size is small enough.

    A larger DataFrame gets its own shuffle before the join. Adaptive query execution (AQE) needs that plan
    shape to split a skewed partition; it cannot do so when an aggregate feeds the join directly. By default
    AQE also skips the split if it adds a later shuffle, so it is forced unless the session already sets that option.

    The sort-merge join is hinted explicitly. Otherwise the planner would rely on file size, and millions of
    repetitive rows can compress to less than the broadcast threshold.
    """
    size_observation = Observation()
    materialized_df = materialize(
        df.observe(size_observation, F.sum(_estimate_row_bytes(df)).alias("bytes"))
    )
    if (size_observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        return broadcast(materialized_df)
    if df.sparkSession.conf.get(FORCE_SKEW_JOIN_CONF, None) is None:
        df.sparkSession.conf.set(FORCE_SKEW_JOIN_CONF, "true")
    return materialized_df.hint("merge")


def _try_inline_rows(df: DataFrame) -> DataFrame | None:
    """Collect the rows and inline them in the query plan, or return ``None`` if they exceed the size limits."""
    arrow_table = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_INLINE_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def inline_or_materialize(df: DataFrame) -> DataFrame:
    """Inline a small result so it can be reused without recomputation, or materialize it if it is too large."""
    inlined_df = _try_inline_rows(df)
    return materialize(df) if inlined_df is None else inlined_df


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a small lookup table without writing it to disk, falling back to ``materialize_for_join``."""
    inlined_df = _try_inline_rows(lookup_df)
    return (
        materialize_for_join(lookup_df) if inlined_df is None else broadcast(inlined_df)
    )


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column:
    """Eagerly count rows per key and return a predicate matching the keys too large for a single task.

    There are at most a few hot keys per shuffle partition, regardless of row count. Keys are counted by
    hash, so a collision can cause a rare false positive, but never a false negative.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*key)
    key_counts = df.groupBy(key_hash.alias("key_hash")).count()
    rows_per_partition = key_counts.select(F.sum("count") / num_partitions).scalar()
    hot_keys = key_counts.filter(
        col("count") > rows_per_partition * HOT_KEY_TASK_FRACTION
    )
    return key_hash.isin([row.key_hash for row in hot_keys.collect()])


def sort_with_salt(df: DataFrame, *order: Column) -> DataFrame:
    """Sort globally, salting with the partition ID so that a skewed sort key can span several partitions."""
    return df.orderBy(*order, spark_partition_id())


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, distributing large counts across tasks."""
    chunk_starts = sequence(lit(1), col(count_col), lit(COPIES_PER_CHUNK))
    # Chunks are tiny until they are exploded, so set the partition count to keep AQE from coalescing them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.withColumn("_first", explode(chunk_starts)).repartition(
        num_partitions, *df.columns, "_first"
    )
    chunk_end = least(col(count_col), col("_first") + (COPIES_PER_CHUNK - 1))
    return chunks.withColumn("_copy", explode(sequence("_first", chunk_end))).drop(
        count_col, "_first", "_copy"
    )


def with_lag(
    df: DataFrame,
    group: Sequence[str],
    block: Column,
    order: Column,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value`` in each group, like ``lag``. ``value`` must be non-null.

    To avoid sorting a whole group in one task, ``block`` splits it into consecutive ranges of ``order``, which
    must be unique. Each block is sorted separately, then a second pass over their boundary rows links them.
    """
    block_window = Window.partitionBy(*group, "_block").orderBy(order)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            output_col: lag(value).over(block_window),
            "_followed": lead(lit(True), default=False).over(block_window),
        }
    )
    # Interior rows keep their block. Boundary rows move to a shared null block, where they become adjacent.
    is_interior = col(output_col).isNotNull() & col("_followed")
    regrouped_df = lagged_df.withColumn("_block", when(is_interior, col("_block")))
    return regrouped_df.withColumn(
        output_col, coalesce(output_col, lag(value).over(block_window))
    ).drop("_block", "_followed")


def with_running_sums(
    df: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add running sums within each group, with each group total as ``<name>_final``.

    To avoid sorting a whole group in one task, the ``block`` column numbers consecutive ranges of ``order``.
    Each block is summed separately and then offset by the total of the preceding blocks. A block starts
    exactly where the previous one ended, so running sums of positive doubles stay monotonic.
    """
    block_window = Window.partitionBy(*group, block).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums = df.withColumns(
        {"_position": row_number().over(block_window)}
        | {name: F.sum(value).over(running_window) for name, value in sums.items()}
    )

    group_window = Window.partitionBy(*group).orderBy(block)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = partial_sums.groupBy(*group, block).agg(
        *(max_by(name, "_position").alias(name) for name in sums)
    )
    offsets = block_sums.select(
        *group,
        block,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_final") for name in sums),
    )
    return (
        partial_sums.join(offsets, [*group, block])
        .withColumns({name: col(f"_before_{name}") + col(name) for name in sums})
        .drop("_position", *(f"_before_{name}" for name in sums))
    )
