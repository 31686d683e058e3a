"""Price history: validity periods, changes between exports, and cost at historical prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    stack,
    when,
)

from bytetally.functions.choices import first_match
from bytetally.functions.times import shift, utc_date, utc_midnight
from bytetally.operators.lives import build_usage_timeline
from bytetally.operators.pricing import (
    filter_storage_skus,
    flatten_skus,
    get_max_price_per_key,
    build_price_candidates,
)
from bytetally.operators.skew import broadcast_if_small
from bytetally.schemas import DAY_COLUMN, USAGE_KEY, PRICE_COLUMN, PRICE_KEY


def _with_adjacent_exports(prices: DataFrame) -> DataFrame:
    """Add the timestamps of the previous and next exports to each row."""
    # The array has one entry per export, so its size does not depend on the size of the price list.
    export_times = prices.agg(sort_array(collect_set("export_time")).alias("times"))
    adjacent_exports = export_times.select(
        "times", posexplode("times").alias("number", "export_time")
    ).select(
        "export_time",
        get("times", col("number") - 1).alias("previous_export"),
        get("times", col("number") + 1).alias("next_export"),
    )
    return prices.join(broadcast_if_small(adjacent_exports), "export_time")


def _get_prices_per_export(pricing: DataFrame) -> DataFrame:
    """Build a price lookup for each export. Exports with no storage prices are treated as incomplete and dropped."""
    lookups = get_max_price_per_key(
        build_price_candidates(filter_storage_skus(flatten_skus(pricing))),
        "export_time",
    )
    return lookups.filter(
        col("export_time").isNotNull()
        & col("region").isNotNull()
        & col(PRICE_COLUMN).isNotNull()
    )


def _collapse_into_periods(prices: DataFrame) -> DataFrame:
    """Merge a key's consecutive exports at the same price into one period. ``since`` is each row's effective start."""
    price_window = Window.partitionBy(*PRICE_KEY).orderBy("export_time")
    is_same_period = (lag("next_export").over(price_window) == col("export_time")) & (
        lag(PRICE_COLUMN).over(price_window) == col(PRICE_COLUMN)
    )
    with_period_start = _with_adjacent_exports(prices).withColumn(
        "start", when(is_same_period, None).otherwise(col("since"))
    )
    return (
        with_period_start.withColumn("valid_from", F.max("start").over(price_window))
        .groupBy(*PRICE_KEY, "valid_from")
        .agg(
            max_by("next_export", "export_time").alias("valid_to"),
            F.max(PRICE_COLUMN).alias(PRICE_COLUMN),
        )
    )


def build_price_periods(pricing: DataFrame) -> DataFrame:
    """Build each key's price history (SCD Type 2), with validity periods ``[valid_from, valid_to)``."""
    return _collapse_into_periods(
        _get_prices_per_export(pricing).withColumn("since", col("export_time"))
    )


def extend_price_periods(periods: DataFrame, pricing: DataFrame) -> DataFrame:
    """Incrementally update stored periods with the exports after their last change; older exports are ignored.

    The open periods carry the state of all earlier exports, so the result matches a full rebuild.
    """
    last_change = periods.select(F.max(greatest("valid_from", "valid_to"))).first()[0]
    if last_change is None:
        return build_price_periods(pricing)
    is_open = col("valid_to").isNull()
    current_prices = periods.filter(is_open).select(
        *PRICE_KEY,
        PRICE_COLUMN,
        lit(last_change).alias("export_time"),
        col("valid_from").alias("since"),
    )
    new_prices = _get_prices_per_export(
        pricing.filter(col("export_time") > last_change)
    )
    updated_periods = _collapse_into_periods(
        current_prices.unionByName(new_prices.withColumn("since", col("export_time")))
    )
    return periods.filter(~is_open).unionByName(updated_periods)


def diff_price_exports(pricing: DataFrame) -> DataFrame:
    """Return the SKUs of any service that were added, removed or repriced between consecutive exports."""
    valid_skus = flatten_skus(pricing).filter(
        col("export_time").isNotNull() & col("sku_id").isNotNull()
    )
    # Each row is the new side of the diff for its own export and the old side for the next export.
    current_export = when(col("previous_export").isNotNull(), col("export_time"))
    diff_sides = _with_adjacent_exports(valid_skus).select(
        "sku_id",
        PRICE_COLUMN,
        stack(lit(2), current_export, lit(True), "next_export", lit(False)).alias(
            "at", "is_new"
        ),
    )
    is_new = col("is_new")
    old_usd = F.max(when(~is_new, col(PRICE_COLUMN)))
    new_usd = F.max(when(is_new, col(PRICE_COLUMN)))
    change_type = first_match(
        [
            (bool_and(is_new), "added"),
            (bool_and(~is_new), "removed"),
            (~old_usd.eqNullSafe(new_usd), "repriced"),
        ]
    )
    return (
        diff_sides.filter(col("at").isNotNull())
        .groupBy(col("at").alias("export_time"), "sku_id")
        .agg(
            change_type.alias("change_type"),
            old_usd.alias("old_usd"),
            new_usd.alias("new_usd"),
        )
        .filter(col("change_type").isNotNull())
    )


def compute_cost_at_historical_prices(
    usage: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute the cost of daily usage at the price in effect at the start of each day. Unpriced usage is kept."""
    price_periods = broadcast_if_small(
        periods.withColumnsRenamed({"region": "_region", "storage_class": "_class"})
    )
    midnight = utc_midnight(DAY_COLUMN)
    join_condition = (
        (col("region") == col("_region"))
        & (col("storage_class") == col("_class"))
        & (col("valid_from") <= midnight)
        & (col("valid_to").isNull() | (midnight < col("valid_to")))
    )
    return usage.join(price_periods, join_condition, "left").select(
        DAY_COLUMN,
        *USAGE_KEY,
        "gibibytes",
        PRICE_COLUMN,
        col("valid_from").alias("price_valid_from"),
        (col("gibibytes") * col(PRICE_COLUMN)).alias("monthly_cost_usd"),
    )


def cost_change_breakdown(historical_cost: DataFrame) -> DataFrame:
    """Split each project's day-over-day change in monthly cost into volume, price, added usage and removed usage."""
    usage_window = Window.partitionBy(*USAGE_KEY).orderBy(DAY_COLUMN)
    size = col("gibibytes")
    price = col(PRICE_COLUMN)
    cost = col("monthly_cost_usd")
    with_adjacent_days = historical_cost.filter(price.isNotNull()).withColumns(
        {
            "was_there": lag(DAY_COLUMN)
            .over(usage_window)
            .eqNullSafe(date_sub(DAY_COLUMN, 1)),
            "stays": lead(DAY_COLUMN)
            .over(usage_window)
            .eqNullSafe(date_add(DAY_COLUMN, 1)),
            "old_size": lag(size).over(usage_window),
            "old_price": lag(price).over(usage_window),
        }
    )
    # If a usage key is missing the next day, emit a second row that records its removal on that day.
    with_removals = with_adjacent_days.withColumn(
        "leaves",
        explode(when(col("stays"), lit([False])).otherwise(lit([False, True]))),
    )
    is_removal = col("leaves")
    is_matched = ~is_removal & col("was_there")

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0.0))

    daily_changes = with_removals.groupBy(
        "gcp_project", date_add(DAY_COLUMN, is_removal.cast("int")).alias(DAY_COLUMN)
    ).agg(
        sum_if(~is_removal, cost).alias("monthly_cost_usd"),
        sum_if(is_matched, (size - col("old_size")) * col("old_price")).alias(
            "volume_effect_usd"
        ),
        sum_if(is_matched, size * (price - col("old_price"))).alias("price_effect_usd"),
        sum_if(~is_removal & ~col("was_there"), cost).alias("entered_usd"),
        sum_if(is_removal, cost).alias("left_usd"),
        (bool_or(~is_removal) & bool_or(is_removal | is_matched)).alias(
            "has_both_days"
        ),
    )
    return daily_changes.filter("has_both_days").drop("has_both_days")


def price_change_impact(usage: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each price change's effect on each project's monthly cost, using usage on the new price's first day.

    A usage key that was not observed on that day uses its last known size. ``size_age_days`` is the
    age of the oldest size used.
    """
    price_window = Window.partitionBy(*PRICE_KEY).orderBy("valid_from")
    is_contiguous = lag("valid_to").over(price_window) == col("valid_from")
    price_changes = periods.select(
        *PRICE_KEY,
        date_add(utc_date(shift("valid_from", -timedelta.resolution)), 1).alias(
            "repriced_on"
        ),
        col("valid_from").alias("changed_at"),
        when(is_contiguous, lag(PRICE_COLUMN).over(price_window)).alias("old_usd"),
        col(PRICE_COLUMN).alias("new_usd"),
    ).dropna()
    repriced_on = col("repriced_on")
    usage_with_changes = (
        build_usage_timeline(usage)
        .filter(~col("is_end"))
        .join(broadcast_if_small(price_changes), list(PRICE_KEY))
    )
    affected_usage = usage_with_changes.filter(
        (col(DAY_COLUMN) <= repriced_on) & (repriced_on < col("until"))
    )
    return affected_usage.groupBy(
        "changed_at", *PRICE_KEY, "gcp_project", "old_usd", "new_usd"
    ).agg(
        count("*").alias("bucket_count"),
        F.sum("gibibytes").alias("gibibytes"),
        (F.sum("gibibytes") * (col("new_usd") - col("old_usd"))).alias(
            "monthly_effect_usd"
        ),
        F.max(datediff(repriced_on, DAY_COLUMN)).alias("size_age_days"),
    )
