"""Validation rules and string formatting for snapshot records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    format_string,
    when,
)

from bytetally.functions.choices import first_match
from bytetally.functions.times import format_iso_timestamp

# Log line format for a record. Log searches depend on this exact format.
DESCRIPTION_FORMAT = (
    "GcsMetric[gcpProjectId=%s bucket=%s, region=%s, class=%s, bytes=%.2f, time=%s]"
)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace. Non-breaking spaces do not count as whitespace."""
    # Nearly all values start with a visible ASCII character, so the range check short-circuits the regex.
    return text.isNull() | ~(text.between("!", "~") | text.rlike(r"\P{javaWhitespace}"))


def _validation_rules() -> list[tuple[Column, str]]:
    # (failure condition, error message) pairs, in the order errors are reported.
    return [
        (col("observed_at").isNull(), "observedAt cannot be null"),
        (is_blank(col("region")), "region cannot be null or empty"),
        (is_blank(col("gcp_project")), "gcpProjectId cannot be null or empty"),
        (is_blank(col("bucket_name")), "bucketName cannot be null or empty"),
        (is_blank(col("storage_class")), "storageClass cannot be null or empty"),
        (col("total_bytes") < 0, "totalBytes cannot be negative"),
        (col("total_bytes").isNull(), "totalBytes cannot be null"),
    ]


def record_errors() -> Column:
    """Return all validation error messages for the row, or an empty array if it is valid."""
    messages = array_compact(
        array(*(when(condition, message) for condition, message in _validation_rules()))
    )
    return when(is_valid(), array()).otherwise(messages)


def first_error() -> Column:
    """Return the row's first validation error message, or null if it is valid."""
    return first_match(_validation_rules())


def is_valid() -> Column:
    """Check whether the row passes all validation rules. The result is never null."""
    return first_error().isNull()


def format_rejection_line(row_id: Column, errors: Column) -> Column:
    """Format one line of the insert error report: ``Row 7: first error; second error; ``."""
    return format_string("Row %s: %s; ", row_id, array_join(errors, "; "))


def describe_snapshot() -> Column:
    """Format the row as a log line."""
    fields = ("gcp_project", "bucket_name", "region", "storage_class", "total_bytes")
    return format_string(
        DESCRIPTION_FORMAT, *fields, format_iso_timestamp("observed_at")
    )
