"""Match collector runs to the point feed: the readings in each run's 24-hour lookback, and which arrived late.

A single project can have very many runs and very many readings, so they are never joined on project alone.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
)

from bytetally.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_hour,
    utc_date,
)
from bytetally.operators.points import (
    READING_KEY,
    deduplicate_readings,
    with_held_until,
)
from bytetally.operators.skew import (
    build_hot_key_predicate,
    materialize_for_join,
    with_running_sums,
)
from bytetally.schemas import DAY_COLUMN, RUN_KEY, SERIES_KEY
from bytetally.sources.scratch import materialize

_SERIES_DAY_KEY = [*SERIES_KEY, "poll_day"]


def _with_lookback_days(polls: DataFrame, day: Column) -> DataFrame:
    # A 24-hour lookback spans two UTC days, so exploding to both turns the range join into an equi-join on day.
    return polls.withColumn(DAY_COLUMN, explode(array(date_sub(day, 1), day)))


def get_latest_readings_for_runs(runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each run, return the latest reading of each of its project's series in the preceding 24 hours.

    The range join is binned by hour and matches a reading only to runs within its validity interval,
    so every match is an output row.
    """
    lookback_days = (
        _with_lookback_days(runs, utc_date("scheduled_at"))
        .select("gcp_project", DAY_COLUMN)
        .distinct()
    )
    dated_deliveries = deliveries.withColumn(DAY_COLUMN, utc_date("observed_at"))
    intervals = with_held_until(
        deduplicate_readings(
            dated_deliveries.join(
                materialize_for_join(lookback_days),
                ["gcp_project", DAY_COLUMN],
                "left_semi",
            )
        )
    )

    hourly_readings = intervals.withColumn(
        "hour", explode(sequence(epoch_hour("observed_at"), epoch_hour("held_until")))
    )
    scheduled_at = col("scheduled_at")
    return (
        hourly_readings.join(
            materialize_for_join(runs.withColumn("hour", epoch_hour(scheduled_at))),
            ["gcp_project", "hour"],
        )
        .filter(
            (col("observed_at") <= scheduled_at) & (scheduled_at < col("held_until"))
        )
        .select(scheduled_at, *READING_KEY, "total_bytes")
    )


def _newer_rows_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_min_of_newer_readings(
    readings: DataFrame, expressions: dict[str, Column]
) -> DataFrame:
    """Add the minimum of each expression over the newer readings of the same series and poll day.

    Each hour of a series is sorted separately, and later hours contribute only their pre-aggregated minimums.
    """
    day_key = _SERIES_DAY_KEY
    hour_key = [*_SERIES_DAY_KEY, "hour"]
    # Set the partition count explicitly: a series compresses so well that AQE would coalesce its hours into one task.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hourly_readings = readings.withColumn(
        "hour", floor(col("observed") / MICROS_PER_HOUR)
    ).repartition(num_partitions, *hour_key)
    hourly_mins = hourly_readings.groupBy(*hour_key).agg(
        *(F.min(expr).alias(name) for name, expr in expressions.items())
    )
    later_hour_mins = hourly_mins.select(
        *hour_key,
        *(
            F.min(name).over(_newer_rows_window(day_key, "hour")).alias(name)
            for name in expressions
        ),
    )
    return hourly_readings.join(later_hour_mins, hour_key, "left").withColumns(
        {
            name: least(
                name, F.min(expr).over(_newer_rows_window(hour_key, "observed"))
            )
            for name, expr in expressions.items()
        }
    )


def _build_reading_intervals(deliveries: DataFrame, is_hot_key: Column) -> DataFrame:
    """Deduplicate each poll day's readings and add when a newer one was next observed and next readable.

    Each reading keeps its earliest ``received`` time. For a regular series, deduplication and the lookup of
    newer readings share one shuffle and sort. That would overload a hot key's task, so hot keys are
    deduplicated with a map-side aggregation and sorted one hour at a time.
    """
    observed = col("observed")
    reading_cols = [*_SERIES_DAY_KEY, "first_poll", "last_poll", "observed"]
    next_time_exprs = {
        "next_observed": observed,
        "next_readable": greatest(observed, "received"),
    }

    dedup_window = Window.partitionBy(*_SERIES_DAY_KEY).orderBy(
        observed.desc(), asc_nulls_last("received")
    )
    flagged = deliveries.filter(~is_hot_key).withColumn(
        "is_repeat", observed.eqNullSafe(lag(observed).over(dedup_window))
    )
    regular_readings = flagged.filter(~col("is_repeat")).select(
        *reading_cols, "received"
    )
    hot_key_readings = (
        deliveries.filter(is_hot_key)
        .groupBy(*reading_cols)
        .agg(F.min("received").alias("received"))
    )
    return regular_readings.withColumns(
        {
            name: F.min(expr).over(_newer_rows_window(_SERIES_DAY_KEY, "observed"))
            for name, expr in next_time_exprs.items()
        }
    ).unionByName(
        _with_min_of_newer_readings(hot_key_readings, next_time_exprs).drop("hour")
    )


def _compute_poll_count_deltas(readings: DataFrame) -> DataFrame:
    """Compute the change in each poll count at each time ``at``, per project and poll day.

    A reading contributes to each count for one interval, giving +1 at its start and -1 at its end. To count
    a series only once, only its latest reading, or its latest readable one, represents it at any time.
    """
    observed = col("observed")
    received = col("received")
    expires_at = observed + MICROS_PER_DAY
    readable_at = greatest(observed, received)
    with_end_times = readings.withColumns(
        {
            "newest_until": least(expires_at, "next_observed"),
            "newest_readable_until": least(expires_at, "next_readable"),
        }
    )
    intervals_by_count = {
        "series_count": (observed, col("newest_until")),
        "late_readings": (observed, least(received, expires_at)),
        "newest_is_late": (observed, least(received, "newest_until")),
        "seen_series": (readable_at, col("newest_readable_until")),
    }

    def clip_interval(count_name: str, start: Column, end: Column) -> Column:
        # Once clipped to the day's poll range, nearly all intervals share endpoints and aggregate before the shuffle.
        bounds = greatest(start, "first_poll").alias("start"), least(
            end, col("last_poll") + 1
        ).alias("end")
        return struct(lit(count_name).alias("count"), *bounds)

    clipped_intervals = with_end_times.select(
        "gcp_project",
        "poll_day",
        inline(
            array(
                *(
                    clip_interval(count_name, *endpoints)
                    for count_name, endpoints in intervals_by_count.items()
                )
            )
        ),
    )
    deltas = clipped_intervals.filter(col("start") < col("end")).select(
        "*", stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "change")
    )
    return deltas.groupBy("gcp_project", "poll_day", "at").agg(
        *(
            F.sum(when(col("count") == count_name, col("change"))).alias(count_name)
            for count_name in intervals_by_count
        )
    )


def count_points_missed_by_runs(runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each successful run, count the series that were stale or missed because points arrived late.

    Uses a sweep line: readings become count deltas over time, and each run takes the running sums at its poll time.
    """
    polls = runs.withColumns(
        {"poll_day": utc_date("polled_at"), "at": unix_micros("polled_at")}
    )
    poll_days = polls.groupBy("gcp_project", "poll_day").agg(
        F.min("at").alias("first_poll"), F.max("at").alias("last_poll")
    )
    observed = unix_micros("observed_at")
    lookback_deliveries = (
        deliveries.withColumn(DAY_COLUMN, utc_date("observed_at"))
        .join(
            materialize_for_join(_with_lookback_days(poll_days, col("poll_day"))),
            ["gcp_project", DAY_COLUMN],
        )
        .filter(
            (observed > col("first_poll") - MICROS_PER_DAY)
            & (observed <= col("last_poll"))
        )
        .withColumns({"observed": observed, "received": unix_micros("received_at")})
    )
    readings = _build_reading_intervals(
        lookback_deliveries, build_hot_key_predicate(deliveries, SERIES_KEY)
    )

    timeline = materialize(
        _compute_poll_count_deltas(readings).unionByName(
            polls, allowMissingColumns=True
        )
    )
    count_cols = ("series_count", "late_readings", "newest_is_late", "seen_series")
    running_counts = with_running_sums(
        timeline.withColumn("minute", floor(col("at") / (60 * MICROS_PER_SECOND))),
        group=["gcp_project", "poll_day"],
        block="minute",
        order=[col("at"), asc_nulls_first("scheduled_at")],
        sums={name: coalesce(name, lit(0)) for name in count_cols},
    )
    missed_series = col("series_count") - col("seen_series")
    return running_counts.filter(
        col("scheduled_at").isNotNull() & (col("series_count") > 0)
    ).select(
        *RUN_KEY,
        "polled_at",
        "series_count",
        "late_readings",
        missed_series.alias("missed_series"),
        (col("newest_is_late") - missed_series).alias("stale_series"),
    )
