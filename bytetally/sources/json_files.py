"""JSON Lines I/O for the warehouse insert format and landed response pages."""

from pyspark.sql import DataFrame, SparkSession

from bytetally.functions.times import format_utc_timestamp
from bytetally.schemas import SNAPSHOT_COLUMNS

INSERT_ROWS_SCHEMA = """
    observed_at STRING, region STRING, gcp_project STRING,
    bucket_name STRING, storage_class STRING, total_bytes DOUBLE
"""


def encode_snapshot_rows(snapshots_df: DataFrame) -> DataFrame:
    """Convert snapshots to the insert format: the six snapshot columns, with ``observed_at`` as a UTC string."""
    return snapshots_df.select(*SNAPSHOT_COLUMNS).withColumn(
        "observed_at", format_utc_timestamp("observed_at")
    )


def write_insert_rows(snapshots_df: DataFrame, path: str) -> None:
    """Export snapshots to a new directory as JSON Lines."""
    encode_snapshot_rows(snapshots_df).write.json(path, ignoreNullFields=False)


def read_insert_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read exported snapshots, keeping ``observed_at`` as a string and failing on malformed records."""
    return spark.read.schema(INSERT_ROWS_SCHEMA).json(path, mode="FAILFAST")


def write_landing_pages(pages_df: DataFrame, path: str) -> None:
    """Append response pages to a landing directory, one line per page with its poll key, token and raw body.

    The body is stored as an escaped string, so a truncated response cannot corrupt the enclosing record.
    """
    # Spark's default format would truncate the poll timestamp, which is part of the poll key, to milliseconds.
    timestamp_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    pages_df.write.mode("append").options(**timestamp_options).json(path)
