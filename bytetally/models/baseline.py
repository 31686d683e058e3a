"""Sigma-clipped baselines of daily growth per region and class, used to set alert thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    greatest,
    lag,
    least,
    lit,
    log,
    stddev_pop,
    when,
)

from bytetally.operators.skew import broadcast_if_small, inline_or_materialize
from bytetally.schemas import DAY_COLUMN, USAGE_KEY, PRICE_KEY
from bytetally.sources.scratch import materialize

# Prevents floating-point rounding from clipping a value that lies exactly on a bound.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def daily_growth(usage: DataFrame) -> DataFrame:
    """Compute day-over-day log ``growth`` per usage key, where both sizes are positive and differ."""
    by_day = Window.partitionBy(*USAGE_KEY).orderBy(DAY_COLUMN)
    size = col("gibibytes")
    previous_size = col("before")
    lagged = usage.withColumn(
        "before",
        when(
            lag(DAY_COLUMN).over(by_day) == date_sub(DAY_COLUMN, 1),
            lag(size).over(by_day),
        ),
    )
    changed = lagged.filter((size > 0) & (previous_size > 0) & (size != previous_size))
    return changed.select(*PRICE_KEY, log(size / previous_size).alias("growth"))


def _compute_group_stats(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each group's count, mean, standard deviation, min and max. Constant groups have a stddev of exactly 0."""
    min_growth = F.min("growth")
    max_growth = F.max("growth")
    return df.groupBy(*PRICE_KEY, *passthrough_cols).agg(
        count("*").alias("kept_count"),
        when(min_growth < max_growth, avg("growth"))
        .otherwise(min_growth)
        .alias("mean_growth"),
        when(min_growth < max_growth, stddev_pop("growth"))
        .otherwise(0.0)
        .alias("stddev_growth"),
        min_growth.alias("least"),
        max_growth.alias("greatest"),
    )


def sigma_clipped_baseline(
    growth: DataFrame, num_stddevs: float = 3.0, max_rounds: int = 10
) -> DataFrame:
    """Return the mean and standard deviation of growth per region and class after iterative outlier removal.

    The data is skewed towards a few groups, so no group is ever collected. A group's retained values always form
    a range, so the input is materialized once and each iteration is one aggregation over the values within bounds.
    """
    values = materialize(growth)
    max_deviation = num_stddevs * _ROUNDING_TOLERANCE_FACTOR * col("stddev_growth")
    lower_bound = greatest("least", col("mean_growth") - max_deviation)
    upper_bound = least("greatest", col("mean_growth") + max_deviation)
    has_outliers = (lower_bound > col("least")) | (upper_bound < col("greatest"))

    group_stats = inline_or_materialize(
        _compute_group_stats(values).withColumns(
            {"value_count": col("kept_count"), "rounds": lit(0)}
        )
    )
    for iteration in range(1, max_rounds + 1):
        bounds = group_stats.filter(has_outliers).select(
            *PRICE_KEY,
            "value_count",
            lower_bound.alias("low"),
            upper_bound.alias("high")
        )
        if bounds.isEmpty():
            break
        with_bounds = values.join(broadcast_if_small(bounds), list(PRICE_KEY))
        inliers = with_bounds.filter(col("growth").between(col("low"), col("high")))
        clipped_stats = _compute_group_stats(inliers, "value_count").withColumn(
            "rounds", lit(iteration)
        )
        group_stats = inline_or_materialize(
            clipped_stats.unionByName(group_stats.filter(~has_outliers))
        )
    return group_stats.select(
        *PRICE_KEY,
        "value_count",
        "kept_count",
        "mean_growth",
        "stddev_growth",
        "rounds"
    )
