"""Validate records against the snapshot rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bytetally.functions.records import (
    describe_snapshot,
    first_error,
    is_valid,
    record_errors,
    format_rejection_line,
)


class InvalidRecordError(ValueError):
    """Raised when a record fails validation, with the message of the first failed rule."""


def flag_records(records: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``first_error`` and ``errors`` columns to every record (flag mode)."""
    return records.withColumns(
        {
            "is_valid": is_valid(),
            "first_error": first_error(),
            "errors": record_errors(),
        }
    )


def require_valid(records: DataFrame) -> DataFrame:
    """Validate eagerly, before anything is written, and raise an invalid record's first error (strict mode)."""
    error_row = records.filter(~is_valid()).select(first_error()).first()
    if error_row is not None:
        raise InvalidRecordError(error_row[0])
    return records


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that pass every validation rule."""
    return records.filter(is_valid())


def filter_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with an ``errors`` column."""
    return records.filter(~is_valid()).withColumn("errors", record_errors())


def build_rejected_rows_report(staged_records: DataFrame) -> DataFrame:
    """Build the insert error report, with a ``message`` listing all errors of each invalid staged record."""
    message = format_rejection_line(col("record_id"), col("errors"))
    return filter_invalid_records(staged_records).select(
        "record_id", "batch_id", message.alias("message")
    )


def format_record_log_lines(staged_records: DataFrame) -> DataFrame:
    """Format each valid staged record as a log line."""
    return filter_valid_records(staged_records).select(
        "record_id", describe_snapshot().alias("description")
    )
