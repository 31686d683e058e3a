"""Decode, deduplicate and aggregate the flat feed of metric points."""

from collections.abc import Sequence
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from bytetally.functions.metrics import (
    LOOKBACK,
    ceil_end_second,
    decode_point,
    extract_labels,
    has_end_time,
    point_bytes,
    point_objects,
    point_time,
    sub_microsecond_nanos,
)
from bytetally.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    SECONDS_PER_DAY,
    epoch_hour,
    duration_to_micros,
    shift,
    utc_date,
)
from bytetally.functions.units import (
    bytes_to_gib,
    is_valid_size,
    monthly_cost,
    normalize_negative_zero,
)
from bytetally.operators.polls import filter_metric_scope
from bytetally.operators.pricing import join_prices
from bytetally.operators.skew import with_lag
from bytetally.schemas import (
    COUNT_METRIC,
    DAY_COLUMN,
    USAGE_KEY,
    PRICE_COLUMN,
    SERIES_KEY,
    SIZE_METRIC,
    SNAPSHOT_COLUMNS,
)

READING_KEY = (*SERIES_KEY, "observed_at")
# Each series is sorted within time blocks of this duration, which must divide a day evenly.
_BLOCK_DURATION = timedelta(hours=6)
LATENCY_THRESHOLDS = {
    "within_5_minutes": timedelta(minutes=5),
    "within_1_hour": timedelta(hours=1),
    "within_6_hours": timedelta(hours=6),
    "within_24_hours": timedelta(hours=24),
}


def decode_size_deliveries(
    points: DataFrame, metric_type: str = SIZE_METRIC
) -> DataFrame:
    """Decode delivered size points that have an end time and a valid size. Duplicates are kept."""
    point = col("point")
    valid_points = filter_metric_scope(points, metric_type).filter(
        has_end_time(point) & is_valid_size(point_bytes(point))
    )
    decoded = valid_points.select(
        *extract_labels(SERIES_KEY), *decode_point(point), "received_at"
    )
    return decoded.withColumn(
        "total_bytes", normalize_negative_zero(col("total_bytes"))
    )


def decode_size_and_count_deliveries(
    points: DataFrame, size_metric: str = SIZE_METRIC, count_metric: str = COUNT_METRIC
) -> DataFrame:
    """Decode valid deliveries of both metrics in one pass; each row has either ``total_bytes`` or ``object_count``."""
    point = col("point")
    metric_type = col("metric.type")
    is_size = (metric_type == size_metric) & is_valid_size(point_bytes(point))
    is_count = (metric_type == count_metric) & (point_objects(point) >= 0)
    return points.filter(has_end_time(point) & (is_size | is_count)).select(
        *extract_labels(SERIES_KEY),
        point_time(point).alias("observed_at"),
        when(is_size, normalize_negative_zero(point_bytes(point))).alias("total_bytes"),
        when(is_count, point_objects(point)).alias("object_count"),
    )


def deduplicate_readings(deliveries: DataFrame) -> DataFrame:
    """Return one reading per series and timestamp, with the maximum size and the earliest receipt time."""
    return deliveries.groupBy(*READING_KEY).agg(
        F.max("total_bytes").alias("total_bytes"),
        F.min("received_at").alias("first_received_at"),
    )


def get_latest_size(df: DataFrame, key_columns: Sequence[Column | str]) -> DataFrame:
    """Return the latest ``observed_at`` for each key and the maximum ``total_bytes`` at that timestamp."""
    latest = df.groupBy(*key_columns).agg(
        F.max(struct("observed_at", "total_bytes")).alias("newest")
    )
    return latest.select("*", "newest.*").drop("newest")


def flatten_points(series: DataFrame, metric_type: str = SIZE_METRIC) -> DataFrame:
    """Explode and deduplicate the size points of overlapping polls, adding ``copies`` and ``first_polled_at``."""
    points = series.withColumn("point", explode("points")).withColumnRenamed(
        "as_of", "received_at"
    )
    return (
        decode_size_deliveries(points, metric_type)
        .groupBy(*READING_KEY)
        .agg(
            F.max("total_bytes").alias("total_bytes"),
            count("*").alias("copies"),
            F.min("received_at").alias("first_polled_at"),
        )
    )


def latest_point_per_series(
    points: DataFrame, metric_type: str = SIZE_METRIC, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest point of each size series as an unvalidated record, also grouping by the ``per`` columns.

    A series is identified by its full metric and resource label maps, so series that differ only in a label
    that snapshots omit still produce separate records.
    """

    def sort_label_entries(column_name: str) -> Column:
        return coalesce(sort_array(map_entries(column_name)), array())

    point = col("point")
    observed_at, total_bytes = decode_point(point)
    candidates = filter_metric_scope(points, metric_type).select(
        *per,
        *extract_labels(USAGE_KEY),
        struct(
            sort_label_entries("metric.labels"), sort_label_entries("resource.labels")
        ).alias("identity"),
        struct(observed_at, sub_microsecond_nanos(point), total_bytes).alias("point"),
    )
    # This is a sort-based aggregate. Using a hash as the first grouping key avoids most label comparisons.
    by_series = candidates.groupBy(
        xxhash64("identity", *per), "identity", *per, *USAGE_KEY
    )
    latest = by_series.agg(F.max("point").alias("point")).select("*", "point.*")
    return latest.select(*SNAPSHOT_COLUMNS, *per)


def replay_schedule(
    points: DataFrame, run_time: time, metric_type: str = SIZE_METRIC
) -> DataFrame:
    """Return the records that a daily collector run at ``run_time`` UTC would produce, with their ``run_at``.

    Daily lookback windows are contiguous and do not overlap, so each point's run can be computed without a join.
    """
    offset_seconds = run_time.hour * 3_600 + run_time.minute * 60 + run_time.second
    run_day = ceil((ceil_end_second(col("point")) - offset_seconds) / SECONDS_PER_DAY)
    timestamped = points.filter(has_end_time(col("point")))
    with_run_at = timestamped.withColumn(
        "run_at", timestamp_seconds(run_day * SECONDS_PER_DAY + offset_seconds)
    )
    return latest_point_per_series(with_run_at, metric_type, per=["run_at"])


def with_held_until(readings: DataFrame, max_hold: timedelta = LOOKBACK) -> DataFrame:
    """Add ``held_until``: the time of the next reading in the series, capped at ``max_hold`` after this one."""
    observed_at = col("observed_at")
    with_next_at = with_lag(
        readings,
        SERIES_KEY,
        epoch_hour(observed_at),
        observed_at.desc(),
        "next_at",
        observed_at,
    )
    return with_next_at.withColumn(
        "held_until", least("next_at", shift(observed_at, max_hold))
    ).drop("next_at")


def _gib_microseconds(duration_micros: Column) -> Column:
    return bytes_to_gib(col("total_bytes")) * duration_micros


def _summarize_time_blocks(deliveries: DataFrame, max_hold: timedelta) -> DataFrame:
    """Summarize each series and time block: the first timestamp, the last reading, and totals for the other readings.

    Deduplication, sorting and aggregation share a single shuffle. Times are in microseconds.
    """
    with_micros = deliveries.select(
        *SERIES_KEY, unix_micros("observed_at").alias("at"), "total_bytes"
    )
    blocks = with_micros.withColumn(
        "block", col("at") - pmod("at", lit(duration_to_micros(_BLOCK_DURATION)))
    ).repartition(*SERIES_KEY, "block")
    # Among deliveries with the same timestamp the largest sorts last, so the duplicates get a zero duration.
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("at", "total_bytes")
    with_gap = blocks.withColumn("gap", lead("at").over(block_window) - col("at"))
    hold_micros = least(coalesce("gap", lit(0)), lit(duration_to_micros(max_hold)))
    return with_gap.groupBy(*SERIES_KEY, "block").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.sum(hold_micros).alias("inner_micros"),
        F.sum(_gib_microseconds(hold_micros)).alias("inner_gib_micros"),
        F.max(when(col("gap").isNull(), col("total_bytes"))).alias("total_bytes"),
    )


def time_weighted_usage(
    deliveries: DataFrame, max_hold: timedelta = LOOKBACK
) -> DataFrame:
    """Compute GiB-hours per usage key and UTC day, forward-filling each reading for at most ``max_hold``."""
    summaries = _summarize_time_blocks(deliveries, max_hold).repartition(*USAGE_KEY)
    start = col("last_at")
    next_at = lead("first_at").over(Window.partitionBy(*SERIES_KEY).orderBy("block"))
    intervals = summaries.withColumn(
        "end", least(next_at, start + duration_to_micros(max_hold))
    )

    first_day, last_day = (
        unix_date(utc_date(timestamp_micros(micros)))
        for micros in (start, col("end") - 1)
    )
    daily_intervals = intervals.select(
        "*", posexplode(sequence(first_day, last_day)).alias("days_later", "day")
    )
    midnight = col("day").cast("long") * MICROS_PER_DAY
    is_first_day = (col("days_later") == 0).cast("int")
    overlap_micros = least("end", midnight + MICROS_PER_DAY) - greatest(start, midnight)
    return daily_intervals.groupBy(
        date_from_unix_date("day").alias("usage_date"), *USAGE_KEY
    ).agg(
        (
            F.sum(
                _gib_microseconds(overlap_micros)
                + is_first_day * col("inner_gib_micros")
            )
            / MICROS_PER_HOUR
        ).alias("gib_hours"),
        (
            F.sum(overlap_micros + is_first_day * col("inner_micros")) / MICROS_PER_HOUR
        ).alias("series_hours"),
    )


def storage_type_breakdown(deliveries: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute daily size and monthly cost per project and storage type, using each series' last reading of the day."""
    end_of_day_sizes = get_latest_size(
        deliveries, [*SERIES_KEY, utc_date("observed_at").alias(DAY_COLUMN)]
    )
    size = col("total_bytes")
    by_type = (
        join_prices(end_of_day_sizes, prices)
        .groupBy(DAY_COLUMN, "gcp_project", "storage_type")
        .agg(
            count("*").alias("series_count"),
            F.sum(bytes_to_gib(size)).alias("gibibytes"),
            F.sum(monthly_cost(size, col(PRICE_COLUMN))).alias("monthly_cost_usd"),
        )
    )
    share = try_divide(
        "gibibytes",
        F.sum("gibibytes").over(Window.partitionBy(DAY_COLUMN, "gcp_project")),
    )
    return by_type.withColumn("project_share", share).select(
        DAY_COLUMN,
        "gcp_project",
        "storage_type",
        "series_count",
        "gibibytes",
        "project_share",
        "monthly_cost_usd",
    )


def compute_feed_latency(readings: DataFrame) -> DataFrame:
    """Compute the fraction of readings received within each of ``LATENCY_THRESHOLDS``, per day and region.

    Use this to choose how long after a measurement a run should start, or how long its lookback should be.
    """
    delay_micros = unix_micros("first_received_at") - unix_micros("observed_at")
    return readings.groupBy(utc_date("observed_at").alias(DAY_COLUMN), "region").agg(
        count("*").alias("reading_count"),
        *(
            avg((delay_micros <= duration_to_micros(threshold)).cast("double")).alias(
                name
            )
            for name, threshold in LATENCY_THRESHOLDS.items()
        ),
        (F.max(delay_micros) / MICROS_PER_HOUR).alias("longest_delay_hours"),
    )
