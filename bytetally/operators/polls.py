"""Convert polled time series to snapshot records. Each series is reduced independently, without a shuffle."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from bytetally.functions.metrics import (
    LOOKBACK,
    decode_point,
    extract_labels,
    latest_point_in_lookback,
)
from bytetally.functions.records import first_error
from bytetally.operators.costly import with_column_no_pushdown
from bytetally.schemas import USAGE_KEY, POLL_KEY, SIZE_METRIC, SNAPSHOT_COLUMNS


def filter_metric_scope(
    df: DataFrame, metric_type: str = SIZE_METRIC, project: str | None = None
) -> DataFrame:
    """Filter series or points by metric type and, optionally, by project label."""
    df = df.filter(col("metric.type") == metric_type)
    if project is None:
        return df
    (project_label,) = extract_labels(["gcp_project"])
    return df.filter(project_label == project)


def validate_series(
    series: DataFrame, metric_type: str = SIZE_METRIC, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one row per polled series, with its decoded record and first validation error.

    ``is_size`` flags series of the requested metric and ``is_record`` flags those that also have a point in the
    lookback window. Only records can have a ``first_error``. Other input columns pass through.
    """
    is_size = col("metric.type").eqNullSafe(metric_type)
    latest_point = when(
        is_size, latest_point_in_lookback(col("points"), col("as_of"), lookback)
    )
    with_labels = series.select(
        "*", *extract_labels(USAGE_KEY), is_size.alias("is_size")
    )
    decoded = with_column_no_pushdown(with_labels, "point", latest_point).select(
        "*", *decode_point(col("point"))
    )
    is_record = col("point").isNotNull()
    validated = decoded.withColumns(
        {"is_record": is_record, "first_error": when(is_record, first_error())}
    )
    return validated.drop("metric", "resource", "points", "point")


def summarize_polls(
    validated: DataFrame, order: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Return one row per poll with its counts and its first validation error, as sorted by ``order``."""
    invalid_count = count("first_error")
    error_sort_key = when(col("first_error").isNotNull(), struct(*order))
    return validated.groupBy(*POLL_KEY).agg(
        count("*").alias("series_count"),
        count_if("is_size").alias("size_series_count"),
        count_if("is_record").alias("record_count"),
        invalid_count.alias("invalid_count"),
        when(invalid_count == 0, count_if("is_record"))
        .otherwise(0)
        .alias("inserted_count"),
        min_by("first_error", error_sort_key).alias("first_error"),
    )


def failed_polls(summary: DataFrame) -> DataFrame:
    """Return the polls that failed validation, with their first error. None of their records may be written."""
    return summary.filter(col("first_error").isNotNull()).select(
        *POLL_KEY, "invalid_count", "first_error"
    )


def get_accepted_records(validated: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the records of polls that passed validation. Duplicates are kept.

    Pass a materialized summary: the planner uses its size on disk to decide whether to broadcast it.
    """
    failed_poll_keys = failed_polls(summary).select(*POLL_KEY)
    records = validated.filter("is_record")
    return records.join(failed_poll_keys, list(POLL_KEY), "left_anti").select(
        *SNAPSHOT_COLUMNS
    )
