"""Helpers for date-partitioned tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from bytetally.schemas import DAY_COLUMN

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Day = date | None


def collect_distinct_days(
    df: DataFrame, day_column: Column | str = DAY_COLUMN
) -> list[Day]:
    """Collect the distinct days to the driver. The result is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(day_column).distinct().collect()]


def build_day_filter(days: Iterable[Day], day_column: str = DAY_COLUMN) -> Column:
    """Build a predicate for the given days. It uses literals, so partitions are pruned before file listing."""
    days = list(days)
    in_days = col(day_column).isin([day for day in days if day is not None])
    return in_days | col(day_column).isNull() if None in days else in_days


def cluster_by_day(df: DataFrame, day_column: str = DAY_COLUMN) -> DataFrame:
    """Rebalance for a partitioned write: small partitions get one file, large ones are split across tasks."""
    return df.hint("rebalance", day_column)


def partition_name(day_column: str, day: Day) -> str:
    """Return the partition directory name for a day."""
    return f"{day_column}={day or NULL_PARTITION}"


def partition_day(name: str) -> Day:
    """Parse the day from a partition directory name. Return None for the null partition."""
    value = name.partition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)
