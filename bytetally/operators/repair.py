"""Normalize and impute snapshot labels so that more rows pass validation and match a price."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    sequence,
    struct,
    translate,
    unix_date,
    when,
)

from bytetally.functions.metrics import MISSING_LABEL
from bytetally.functions.records import is_blank, is_valid
from bytetally.functions.times import utc_date
from bytetally.operators.skew import materialize_for_join
from bytetally.schemas import DAY_COLUMN, SNAPSHOT_COLUMNS
from bytetally.sources.scratch import materialize

_LABEL_COLUMNS = ("gcp_project", "region", "storage_class")


def _is_missing(name: str) -> Column:
    return is_blank(col(name)) | (col(name) == MISSING_LABEL)


def _is_valid_and_labeled() -> Column:
    """Return whether a row is valid and has no ``unknown`` label (case-insensitive). The result is never null."""
    return is_valid() & least(
        *(lower(name) != MISSING_LABEL for name in _LABEL_COLUMNS)
    )


def _has_bucket_and_day() -> Column:
    return ~_is_missing("bucket_name") & col(DAY_COLUMN).isNotNull()


def _normalize_labels(snapshots: DataFrame) -> DataFrame:
    """Normalize regions and storage classes to match the price list."""
    storage_class = col("storage_class")
    return snapshots.withColumns(
        {
            "region": translate("region", ascii_uppercase, ascii_lowercase),
            "storage_class": when(storage_class == "STANDARD", "REGIONAL").otherwise(
                storage_class
            ),
        }
    )


def _get_nearby_labels(
    invalid_rows: DataFrame, valid_rows: DataFrame, radius_days: int
) -> DataFrame:
    """Return the labels and dates of ``valid_rows`` close in time to ``invalid_rows``, omitting redundant days.

    Days are grouped into blocks short enough that no row's search window fits strictly inside one. A window that
    includes any day with a given label set in a block also includes the first or last such day, so only those are kept.
    """

    def block_id(offset_days: int = 0) -> Column:
        return floor((unix_date(DAY_COLUMN) + offset_days) / (2 * radius_days + 2))

    by_block = valid_rows.filter(_has_bucket_and_day()).groupBy(
        "bucket_name", block_id().alias("block"), *_LABEL_COLUMNS
    )
    label_ranges = by_block.agg(
        F.min(DAY_COLUMN).alias("first_day"), F.max(DAY_COLUMN).alias("last_day")
    )
    search_blocks = invalid_rows.filter(_has_bucket_and_day()).select(
        "bucket_name",
        explode(sequence(block_id(-radius_days), block_id(radius_days))).alias("block"),
    )
    # These blocks grow with the history, so they are not broadcast. Materializing them lets skewed keys be split.
    # A semi-join would return the same rows, but the optimizer may push it below the aggregate.
    nearby_ranges = label_ranges.join(
        materialize(search_blocks.distinct()).hint("merge"), ["bucket_name", "block"]
    )
    return nearby_ranges.select(
        "bucket_name",
        *_LABEL_COLUMNS,
        explode(array("first_day", "last_day")).alias(DAY_COLUMN),
    )


def _find_consensus_labels(snapshots: DataFrame, radius_days: int) -> DataFrame:
    """For each bucket name and day with a missing label, return the labels all nearby rows share, as ``agreed``.

    Values agree when their min equals their max, so each day can be pre-aggregated to one row before windowing.
    """

    def label_min_max(name: str) -> Column:
        known_value = when(~_is_missing(name), col(name))
        return struct(
            F.min(known_value).alias("least"), F.max(known_value).alias("most")
        ).alias(name)

    by_day = snapshots.filter(_has_bucket_and_day()).groupBy("bucket_name", DAY_COLUMN)
    daily_min_max = by_day.agg(
        *map(label_min_max, _LABEL_COLUMNS),
        bool_or(greatest(*map(_is_missing, _LABEL_COLUMNS))).alias("lacking"),
    )
    search_window = (
        Window.partitionBy("bucket_name")
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(-radius_days, radius_days)
    )

    def consensus_value(name: str) -> Column:
        min_value = F.min(f"{name}.least").over(search_window)
        return when(
            min_value == F.max(f"{name}.most").over(search_window), min_value
        ).alias(name)

    with_consensus = daily_min_max.withColumn(
        "agreed", struct(*map(consensus_value, _LABEL_COLUMNS))
    )
    return with_consensus.filter("lacking").select("bucket_name", DAY_COLUMN, "agreed")


def repair_labels(snapshots: DataFrame, radius_days: int = 3) -> DataFrame:
    """Normalize and impute snapshot labels, adding the day and a list of ``repaired_columns`` to each row.

    A blank or ``unknown`` project, region or class is filled from rows with the same bucket name within
    ``radius_days``, if they have exactly one distinct value. Imputed values are not used to fill other rows.

    ``was_sound`` flags rows that were already valid and fully labeled. They are only normalized, without a shuffle.
    The remaining rows are materialized, so they can be read without scanning the full history.
    """
    with_day = snapshots.select(
        *SNAPSHOT_COLUMNS,
        utc_date("observed_at").alias(DAY_COLUMN),
        struct(*_LABEL_COLUMNS).alias("before"),
    )
    valid_rows = with_day.filter(_is_valid_and_labeled())
    invalid_rows = materialize(with_day.filter(~_is_valid_and_labeled()))
    candidate_labels = invalid_rows.select(
        "bucket_name", *_LABEL_COLUMNS, DAY_COLUMN
    ).unionByName(_get_nearby_labels(invalid_rows, valid_rows, radius_days))
    consensus_labels = materialize_for_join(
        _find_consensus_labels(_normalize_labels(candidate_labels), radius_days)
    )
    imputed = (
        _normalize_labels(invalid_rows)
        .join(consensus_labels, ["bucket_name", DAY_COLUMN], "left")
        .withColumns(
            {
                name: coalesce(when(_is_missing(name), col("agreed")[name]), name)
                for name in _LABEL_COLUMNS
            }
        )
    )
    changed_columns = array(
        *(
            when(~col(name).eqNullSafe(col("before")[name]), name)
            for name in _LABEL_COLUMNS
        )
    )
    output_columns = (
        *SNAPSHOT_COLUMNS,
        array_compact(changed_columns).alias("repaired_columns"),
        DAY_COLUMN,
    )
    normalized = _normalize_labels(valid_rows).select(
        *output_columns, lit(True).alias("was_sound")
    )
    return normalized.unionByName(
        imputed.select(*output_columns, lit(False).alias("was_sound"))
    )
