"""Test helpers for inspecting physical plans and overriding Spark configuration."""

import io
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
