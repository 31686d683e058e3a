"""Column expressions for decoding the labels and points of a monitoring time series."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    ceil,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    pmod,
    struct,
    timestamp_micros,
    transform,
    try_add,
    try_element_at,
    try_multiply,
    try_subtract,
    unix_seconds,
    when,
)

from bytetally.functions.times import MICROS_PER_SECOND

LOOKBACK = timedelta(hours=24)
MISSING_LABEL = "unknown"
# Two 32-bit nanos values differ by less than 5 seconds, so a gap this large determines the order on its own.
_MIN_LEAD_SECONDS = 5

# Output column -> (source label map, key in that map).
LABELS = {
    "gcp_project": ("resource.labels", "project_id"),
    "bucket_name": ("resource.labels", "bucket_name"),
    "region": ("resource.labels", "location"),
    "storage_class": ("metric.labels", "storage_class"),
    "storage_type": ("metric.labels", "storage_type"),
}


def extract_labels(columns: Iterable[str]) -> list[Column]:
    """Extract the given label columns. Missing or null labels default to ``unknown``; blank labels are preserved."""

    def extract_label(column: str) -> Column:
        label_map, key = LABELS[column]
        return coalesce(try_element_at(label_map, lit(key)), lit(MISSING_LABEL)).alias(
            column
        )

    return [extract_label(column) for column in columns]


def _end_time_field(point: Column, field: str) -> Column:
    # The wire format omits zero values, so an unset field means 0.
    return coalesce(point["interval"]["end_time"][field], lit(0))


def has_end_time(point: Column) -> Column:
    """Check whether a point has an end time within the supported timestamp range."""
    return (
        point["interval"]["end_time"]["seconds"].isNotNull()
        & point_time(point).isNotNull()
    )


def point_time(point: Column) -> Column:
    """Return a point's end time truncated (never rounded) to microseconds, or null on overflow."""
    seconds_as_micros = try_multiply(
        _end_time_field(point, "seconds"), lit(MICROS_PER_SECOND)
    )
    return timestamp_micros(
        try_add(seconds_as_micros, floor(_end_time_field(point, "nanos") / 1_000))
    )


def sub_microsecond_nanos(point: Column) -> Column:
    """Return the nanoseconds truncated by ``point_time``, used as a tiebreaker when ordering points."""
    return pmod(_end_time_field(point, "nanos"), lit(1_000))


def ceil_end_second(point: Column) -> Column:
    """Return a point's end time rounded up to a whole epoch second.

    For whole-second bounds, a point falls in ``(a, b]`` if and only if this value does.
    """
    return try_add(
        _end_time_field(point, "seconds"),
        ceil(_end_time_field(point, "nanos") / 1_000_000_000),
    )


def in_lookback(point: Column, as_of: Column, lookback: timedelta = LOOKBACK) -> Column:
    """Check whether a point ends in ``(as_of - lookback, as_of]``, with both bounds truncated to whole seconds."""
    window_end = unix_seconds(as_of)
    return ceil_end_second(point).between(
        window_end - int(lookback.total_seconds()) + 1, window_end
    )


def point_bytes(point: Column) -> Column:
    """Return the size in bytes from a point of the size metric."""
    return coalesce(point["value"]["double_value"], lit(0.0))


def point_objects(point: Column) -> Column:
    """Return the object count from a point of the count metric."""
    return coalesce(point["value"]["int64_value"], lit(0))


def decode_point(point: Column) -> list[Column]:
    """Decode a size point into ``observed_at`` and ``total_bytes`` columns."""
    return [
        point_time(point).alias("observed_at"),
        point_bytes(point).alias("total_bytes"),
    ]


def filter_lookback(
    points: Column, as_of: Column, lookback: timedelta = LOOKBACK
) -> Column:
    """Filter an array of points to those in the lookback window."""
    return F.filter(points, lambda point: in_lookback(point, as_of, lookback))


def latest_point(points: Column) -> Column:
    """Return the latest point in an unsorted array, or null if it is empty. Ties go to the lowest index."""

    def with_sort_key(point: Column, index: Column) -> Column:
        return struct(
            point_time(point),
            sub_microsecond_nanos(point),
            -index,
            point.alias("point"),
        )

    return array_max(transform(points, with_sort_key))["point"]


def latest_point_in_lookback(
    points: Column, as_of: Column, lookback: timedelta = LOOKBACK
) -> Column:
    """Return the latest point in the lookback window, or null if there is none.

    Spark interprets higher-order functions element by element, which is slow. Most arrays arrive newest first,
    so a fast path checks for that with codegen-enabled array functions, and only the rest need a full search.
    """
    first_point = get(points, 0)
    end_seconds = points["interval"]["end_time"]["seconds"]
    max_other_seconds = greatest(
        array_max(F.slice(end_seconds, 2, array_size(end_seconds))), lit(0)
    )
    first_is_latest = (
        try_subtract(get(end_seconds, 0), max_other_seconds) >= _MIN_LEAD_SECONDS
    )
    fallback = latest_point(filter_lookback(points, as_of, lookback))
    return when(
        first_is_latest & in_lookback(first_point, as_of, lookback), first_point
    ).otherwise(fallback)
