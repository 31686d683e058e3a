"""Compare and merge sets of snapshots. The history has no primary key, so duplicate rows are counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from bytetally.functions.units import normalize_negative_zero
from bytetally.operators.points import get_latest_size
from bytetally.operators.skew import repeat_rows
from bytetally.schemas import USAGE_KEY, SNAPSHOT_COLUMNS


def _row_weight(snapshots: DataFrame) -> Column:
    return col("copies") if "copies" in snapshots.columns else lit(1)


def count_copies(snapshots: DataFrame) -> DataFrame:
    """Return each distinct snapshot with its number of ``copies``. Pre-aggregated rows keep their weight.

    For grouping, null equals null, NaN equals NaN, and -0.0 equals 0.0.
    """
    return snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(
        F.sum(_row_weight(snapshots)).alias("copies")
    )


def find_records_to_append(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows to append so the history has at least as many copies of each record as any one ``batch_id``.

    Replaying a batch is idempotent. Duplicates within a batch are preserved, because they come from
    series that differ in a label that is not stored.
    """
    batch_counts = (
        batches.groupBy(*SNAPSHOT_COLUMNS, "batch_id")
        .agg(count("*").alias("wanted"))
        .drop("batch_id")
    )
    history_counts = history.select(
        *SNAPSHOT_COLUMNS, _row_weight(history).alias("held")
    )
    missing_counts = (
        batch_counts.unionByName(history_counts, allowMissingColumns=True)
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg((F.max("wanted") - coalesce(F.sum("held"), lit(0))).alias("missing"))
    )
    return repeat_rows(missing_counts.filter(col("missing") > 0), "missing")


def get_current_sizes(records: DataFrame) -> DataFrame:
    """Return the latest size per usage key from valid records, as the initial state for later merges."""
    latest_sizes = get_latest_size(
        records.withColumn("total_bytes", normalize_negative_zero(col("total_bytes"))),
        USAGE_KEY,
    )
    return latest_sizes.withColumn("merge_result", lit("unchanged"))


def merge_current_sizes(current_sizes: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert valid records into the current sizes. A late-arriving record never overwrites a newer one.

    ``merge_result`` is relative to the initial state, so it does not depend on how records are batched.
    """
    timestamped_size = struct("observed_at", "total_bytes")
    old, new = col("old"), col("new")
    joined = current_sizes.select(
        *USAGE_KEY, timestamped_size.alias("old"), "merge_result"
    ).join(
        get_current_sizes(records).select(*USAGE_KEY, timestamped_size.alias("new")),
        list(USAGE_KEY),
        "full",
    )
    merge_result = (
        when(old.isNull(), "inserted")
        .when((new > old) & (col("merge_result") == "unchanged"), "updated")
        .otherwise(col("merge_result"))
    )
    merged = joined.withColumns(
        {"winner": greatest(old, new), "merge_result": merge_result}
    )
    return merged.select(*USAGE_KEY, "winner.*", "merge_result")
