"""Time series analysis of bucket sizes.

Inputs have one row per day for each bucket or usage key, so window partitions are bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regr_r2,
    regr_slope,
    sequence,
    shiftright,
    sort_array,
    transform,
    unix_date,
    when,
)

from bytetally.functions.times import week_start
from bytetally.operators.costly import with_column_no_pushdown
from bytetally.operators.usage import observation_day
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN, USAGE_KEY


def compute_size_changes(sizes: DataFrame) -> DataFrame:
    """Compute each bucket's change since its previous observation, 7-day change and 30-day moving average."""
    day_window = Window.partitionBy(*BUCKET_KEY).orderBy("day_number")
    size = col("size_gib")
    return sizes.withColumn("day_number", unix_date(DAY_COLUMN)).select(
        *BUCKET_KEY,
        DAY_COLUMN,
        size,
        lag(DAY_COLUMN).over(day_window).alias("previous_date"),
        (size - lag(size).over(day_window)).alias("change_gib"),
        (size - F.max(size).over(day_window.rangeBetween(-7, -7))).alias(
            "change_7d_gib"
        ),
        avg(size).over(day_window.rangeBetween(-29, 0)).alias("avg_30d_gib"),
    )


def forward_fill_gaps(usage: DataFrame, max_fill_days: int = 7) -> DataFrame:
    """Forward-fill each usage key's size over missing days, for at most ``max_fill_days`` days."""
    next_day = lead(DAY_COLUMN).over(Window.partitionBy(*USAGE_KEY).orderBy(DAY_COLUMN))
    missing_days = coalesce(datediff(next_day, DAY_COLUMN) - 1, lit(0))
    with_fill_days = usage.withColumn("carry", least(missing_days, lit(max_fill_days)))
    filled = with_fill_days.withColumn(
        "days_since_observed", explode(sequence(lit(0), "carry"))
    )
    return filled.select(
        *USAGE_KEY,
        date_add(DAY_COLUMN, "days_since_observed").alias(DAY_COLUMN),
        "gibibytes",
        "days_since_observed",
    )


def compute_weekly_rollup(usage: DataFrame) -> DataFrame:
    """Compute the first, last, minimum, maximum and mean size per usage key and week (Monday to Sunday)."""
    return usage.groupBy(week_start(DAY_COLUMN).alias("week_start"), *USAGE_KEY).agg(
        F.count("*").cast("int").alias("observed_days"),
        min_by("gibibytes", DAY_COLUMN).alias("first_gib"),
        max_by("gibibytes", DAY_COLUMN).alias("last_gib"),
        F.min("gibibytes").alias("min_gib"),
        F.max("gibibytes").alias("max_gib"),
        avg("gibibytes").alias("avg_gib"),
    )


def find_unchanged_periods(usage: DataFrame, min_observed_days: int = 14) -> DataFrame:
    """Find long periods in which a usage key's size was exactly constant. Missing days do not end a period."""
    day_window = Window.partitionBy(*USAGE_KEY).orderBy(DAY_COLUMN)
    size = col("gibibytes")
    flagged = usage.withColumns(
        {
            "changed_on": when(
                ~lag(size).over(day_window).eqNullSafe(size), col(DAY_COLUMN)
            ),
            "is_last": lead(DAY_COLUMN).over(day_window).isNull(),
        }
    )
    periods = flagged.withColumn(
        "start_date", F.max("changed_on").over(day_window)
    ).groupBy(*USAGE_KEY, "start_date")
    return periods.agg(
        F.max(DAY_COLUMN).alias("end_date"),
        F.count("*").cast("int").alias("observed_days"),
        F.max(size).alias("gibibytes"),
        bool_or("is_last").alias("is_current"),
    ).filter(col("observed_days") >= min_observed_days)


def bucket_turnover(snapshots: DataFrame) -> DataFrame:
    """Count the active, new, returning, dropped and permanently dropped buckets per day."""
    active_days = (
        snapshots.select(*BUCKET_KEY, observation_day(snapshots)).dropna().distinct()
    )
    day_window = Window.partitionBy(*BUCKET_KEY).orderBy(DAY_COLUMN)
    gaps = active_days.select(
        DAY_COLUMN,
        datediff(DAY_COLUMN, lag(DAY_COLUMN).over(day_window)).alias("since"),
        datediff(lead(DAY_COLUMN).over(day_window), DAY_COLUMN).alias("until"),
    )
    days_since_previous = col("since")
    days_until_next = col("until")
    # A bucket that is inactive the next day emits a second event, which counts it as dropped on that day.
    events = gaps.withColumn(
        "dropped",
        explode(when(days_until_next == 1, lit([False])).otherwise(lit([False, True]))),
    )
    is_dropped = col("dropped")
    daily_counts = events.groupBy(
        date_add(DAY_COLUMN, is_dropped.cast("int")).alias(DAY_COLUMN)
    ).agg(
        count_if(~is_dropped).alias("active_buckets"),
        count_if(~is_dropped & days_since_previous.isNull()).alias("new_buckets"),
        count_if(~is_dropped & (days_since_previous > 1)).alias("returned_buckets"),
        count_if(is_dropped).alias("dropped_buckets"),
        count_if(is_dropped & days_until_next.isNull()).alias("gone_buckets"),
    )
    return daily_counts.filter(col("active_buckets") > 0)


def _sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array column."""
    count = array_size(array_col)
    return (
        get(array_col, shiftright(count - 1, 1)) + get(array_col, shiftright(count, 1))
    ) / 2


def with_median(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Add the exact median of an array column."""
    with_sorted_array = df.withColumn("_ordered", sort_array(array_col))
    return with_column_no_pushdown(
        with_sorted_array, output_col, _sorted_array_median("_ordered")
    ).drop("_ordered")


def with_median_abs_deviation(
    df: DataFrame, array_col: str, center_col: str, output_col: str
) -> DataFrame:
    """Add the exact median absolute deviation of an array column around ``center_col``."""
    abs_deviations = transform(array_col, lambda value: F.abs(value - col(center_col)))
    return with_median(
        df.withColumn(output_col, abs_deviations), output_col, output_col
    )


def size_anomalies(
    sizes: DataFrame,
    mad_threshold: float = 6.0,
    min_relative_deviation: float = 0.25,
    baseline_days: int = 28,
    min_baseline_observations: int = 14,
) -> DataFrame:
    """Find the days on which a bucket's size is an outlier relative to the median of its preceding days.

    An outlier differs from the median by more than ``mad_threshold`` median absolute deviations and by
    more than ``min_relative_deviation`` times the median.
    """
    baseline_window = (
        Window.partitionBy(*BUCKET_KEY)
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(-baseline_days, -1)
    )
    size = col("size_gib")
    with_baseline = sizes.withColumn(
        "baseline", collect_list(size).over(baseline_window)
    )
    with_baseline = with_baseline.filter(
        array_size("baseline") >= min_baseline_observations
    )

    abs_deviation = F.abs(size - col("median_gib"))
    candidates = with_median(with_baseline, "baseline", "median_gib").filter(
        abs_deviation > min_relative_deviation * col("median_gib")
    )
    with_mad = with_median_abs_deviation(
        candidates, "baseline", "median_gib", "mad_gib"
    )
    direction = when(size > col("median_gib"), "up").otherwise("down")
    return with_mad.filter(abs_deviation > mad_threshold * col("mad_gib")).select(
        *BUCKET_KEY,
        DAY_COLUMN,
        size,
        "median_gib",
        "mad_gib",
        direction.alias("direction"),
    )


def fit_growth_trend(
    sizes: DataFrame, horizon_days: int = 30, min_observed_days: int = 7
) -> DataFrame:
    """Fit a least-squares trend per bucket and project its size ``horizon_days`` after the last observation."""
    # Offset by the bucket's last day and minimum size so a one-byte change in a petabyte is not lost to rounding.
    bucket_window = Window.partitionBy(*BUCKET_KEY)
    shifted = sizes.withColumns(
        {
            "day": datediff(DAY_COLUMN, F.max(DAY_COLUMN).over(bucket_window)),
            "rise": col("size_gib") - F.min("size_gib").over(bucket_window),
        }
    )
    has_variance = F.max("rise") > 0
    slope = when(has_variance, regr_slope("rise", "day")).otherwise(0.0)
    projection = F.min("size_gib") + avg("rise") + slope * (horizon_days - avg("day"))
    trends = shifted.groupBy(*BUCKET_KEY).agg(
        F.count("*").cast("int").alias("observed_days"),
        F.max(DAY_COLUMN).alias("last_date"),
        slope.alias("slope_gib_per_day"),
        when(has_variance, regr_r2("rise", "day")).alias("r_squared"),
        greatest(projection, lit(0.0)).alias("projected_gib"),
    )
    return trends.filter(col("observed_days") >= min_observed_days)
