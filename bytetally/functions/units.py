"""Column expressions for storage sizes and costs."""

import math

from pyspark.sql import Column

BYTES_PER_GIB = float(2**30)
MICROS_PER_USD = 1_000_000


def bytes_to_gib(total_bytes: Column) -> Column:
    """Convert bytes to GiB without rounding."""
    return total_bytes / BYTES_PER_GIB


def monthly_cost(total_bytes: Column, price: Column) -> Column:
    """Return the cost of storing ``total_bytes`` for a month. This is a run rate; its sum over days is not spend."""
    return bytes_to_gib(total_bytes) * price


def is_valid_size(total_bytes: Column) -> Column:
    """Check whether a size is finite and non-negative. Spark orders NaN above infinity, so NaN is also rejected."""
    return (total_bytes >= 0) & (total_bytes < math.inf)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return value + 0.0
