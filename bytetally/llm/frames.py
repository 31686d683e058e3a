"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bytetally.operators.skew import materialize_for_join
from bytetally.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace. ``bytes.split`` uses the same delimiters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    """Return the number of words in a text column, or 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a document's join key: its id, plus a text hash to distinguish rows with a null or duplicate id.

    Struct comparison treats null fields as equal, so joins on this key are null-safe and drop no rows.
    """
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate each reference."""
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def filter_by_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Return documents whose key is (``left_semi``) or is not (``left_anti``) in the ``key`` column of ``keys_df``.

    If the measured size of ``keys_df`` is small enough to broadcast, the documents are not shuffled. Otherwise
    they are shuffled once.
    """
    temp_col = unique_column_name(docs, "listed")
    return docs.join(
        materialize_for_join(keys_df.select(col("key").alias(temp_col))),
        key == col(temp_col),
        how,
    )


def scalar_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on one value at a time and transfers the data in Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return arrow_udf(apply, spark_type)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join against a lookup table with one row per key.

    The lookup table is materialized first, so it enters the join through its own shuffle. This plan shape lets
    adaptive query execution (AQE) split a skewed key across tasks, unless the next step groups by the same key.
    """
    return df.join(materialize(lookup_df), on, how)


def materialize_with_ranges(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and materialize the rows with their partition id in a ``range`` column.

    A window partitioned by a key and ``range`` stays bounded in size, however many rows the key has.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each group. ``group_cols`` must not be null.

    Prefix sums are computed within each range partition, then shifted by the total of the preceding ranges.
    """

    def exclusive_prefix_sum(value: Column, window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    partitioned = materialize_with_ranges(df, *group_cols, *order_by)
    range_key = [*group_cols, "range"]
    range_totals = partitioned.groupBy(*range_key).agg(F.sum(amount).alias("total"))
    base_offsets = range_totals.select(
        *range_key,
        exclusive_prefix_sum(
            col("total"), Window.partitionBy(*group_cols).orderBy("range")
        ).alias("offset"),
    )
    local_offset = exclusive_prefix_sum(
        amount, Window.partitionBy(*range_key).orderBy(*order_by)
    )
    return (
        partitioned.join(base_offsets, range_key)
        .withColumn("offset", col("offset") + local_offset)
        .drop("range")
    )
