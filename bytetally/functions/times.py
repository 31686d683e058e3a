"""UTC date arithmetic and timestamp formatting.

Spark's ``to_date``, ``date_format`` and interval addition depend on the session time zone. These helpers
use epoch values instead, so reports produce the same results in any time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 3_600)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + duration_to_micros(duration))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def days_in_month(day: Column | str) -> Column:
    """Return the number of days in a date's month."""
    return dayofmonth(last_day(day))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with six fractional digits: ``2025-03-01 01:55:00.000000``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    return concat(utc_ntz.cast("string"), lit("."), lpad(micros.cast("string"), 6, "0"))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with the fewest fractional digits (0, 3 or 6) that preserve its precision."""
    trimmed = regexp_replace(format_utc_timestamp(timestamp), r"(\.000000|000)$", "")
    return concat(replace(trimmed, lit(" "), lit("T")), lit("Z"))
