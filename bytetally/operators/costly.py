"""Prevent predicate pushdown from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it only once even if downstream filters reference it.

    The optimizer pushes a filter below a projection by inlining the expression at every reference. It
    cannot push a filter below the generator that produces the column, so ``explode_outer`` acts as a barrier.
    """
    return df.withColumn(name, array(expression)).withColumn(name, explode_outer(name))
