"""Additional cost estimates for daily usage: totals, tiered pricing, multi-region ranges and cold classes."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    datediff,
    desc,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from bytetally.functions.skus import MULTI_REGIONAL
from bytetally.functions.times import month_start
from bytetally.operators.lives import build_usage_timeline
from bytetally.operators.pricing import join_prices
from bytetally.operators.usage import daily_usage, filter_by_date_range
from bytetally.schemas import DAY_COLUMN, USAGE_KEY, PRICE_COLUMN, PRICE_KEY

# The classes that have a price, from warm to cold.
PRICED_CLASSES = ("REGIONAL", "NEARLINE", "COLDLINE", "ARCHIVE")

# Cold classes charge for at least this many days, even if the data is deleted sooner.
MIN_STORAGE_DURATION_DAYS = {"NEARLINE": 30, "COLDLINE": 90, "ARCHIVE": 365}
DAYS_PER_PRICE_MONTH = 30


def project_cost_totals(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each project's total size and monthly cost for each day.

    The daily cost report includes only the largest bucket per region and class. ``peaks_usd`` is the sum
    of that report's rows, which shows the error from treating the report as a total.
    """
    size = col("gibibytes")
    price = col(PRICE_COLUMN)
    grouped_usage = usage.groupBy(DAY_COLUMN, "gcp_project", *PRICE_KEY)
    sizes = grouped_usage.agg(
        F.sum(size).alias("gibibytes"), F.max(size).alias("peak_gib")
    )
    return (
        join_prices(sizes, prices)
        .groupBy(DAY_COLUMN, "gcp_project")
        .agg(
            F.sum(size).alias("gibibytes"),
            F.sum(when(price.isNull(), size).otherwise(0.0)).alias("unpriced_gib"),
            F.sum(size * price).alias("monthly_cost_usd"),
            F.sum(col("peak_gib") * price).alias("peaks_usd"),
        )
    )


def _aggregate_project_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy(DAY_COLUMN, "gcp_project", *PRICE_KEY).agg(
        F.sum("gibibytes").alias("gibibytes")
    )


def _build_tier_schedules(price_candidates: DataFrame) -> DataFrame:
    """Return the first-tier price and distinct schedules (arrays of ``(start, end, usd)`` tiers) per price key.

    The number of schedules per key is bounded by its SKUs in one export and does not grow with usage.
    """

    def to_indexed_tier(tier: Column, index: Column) -> Column:
        return struct(
            tier["start_usage_amount"].alias("start"),
            index,
            tier["usd_amount"].alias("usd"),
        )

    def to_tier_range(tier: Column, index: Column) -> Column:
        start = greatest(tier["start"], lit(0.0))
        end = coalesce(get("ordered", index + 1)["start"], lit(math.inf))
        return struct(start.alias("start"), end.alias("end"), tier["usd"].alias("usd"))

    valid_tiers = F.filter(
        transform("tiers", to_indexed_tier),
        lambda t: t["start"].isNotNull() & t["usd"].isNotNull(),
    )
    schedule = when(array_size("ordered") > 0, transform("ordered", to_tier_range))
    return (
        price_candidates.withColumn("ordered", sort_array(valid_tiers))
        .groupBy(*PRICE_KEY)
        .agg(
            F.max(PRICE_COLUMN).alias(PRICE_COLUMN),
            collect_set(schedule).alias("schedules"),
        )
    )


def compute_tiered_project_cost(
    usage: DataFrame, price_candidates: DataFrame
) -> DataFrame:
    """Price each project's daily usage across all volume tiers, alongside the first-tier estimate."""
    size = col("gibibytes")

    def add_tier_cost(acc: Column, tier: Column) -> Column:
        return acc + tier["usd"] * greatest(
            least(size, tier["end"]) - tier["start"], lit(0.0)
        )

    schedule_costs = transform(
        "schedules", lambda tiers: aggregate(tiers, lit(0.0), add_tier_cost)
    )
    return join_prices(
        _aggregate_project_usage(usage), _build_tier_schedules(price_candidates)
    ).select(
        DAY_COLUMN,
        "gcp_project",
        *PRICE_KEY,
        size,
        array_max(schedule_costs).alias("tiered_cost_usd"),
        (size * col(PRICE_COLUMN)).alias("first_tier_cost_usd"),
    )


def multi_region_cost_range(usage: DataFrame, price_candidates: DataFrame) -> DataFrame:
    """Price each project's daily multi-region usage at the cheapest and most expensive class it could be in."""
    is_multi_region = col("storage_class") == MULTI_REGIONAL
    grouped_prices = price_candidates.filter(is_multi_region).groupBy(*PRICE_KEY)
    price_ranges = grouped_prices.agg(
        F.min(PRICE_COLUMN).alias("low"), F.max(PRICE_COLUMN).alias("high")
    )
    size = col("gibibytes")
    return join_prices(
        _aggregate_project_usage(usage.filter(is_multi_region)), price_ranges
    ).select(
        DAY_COLUMN,
        "gcp_project",
        "region",
        size,
        (size * col("low")).alias("low_cost_usd"),
        (size * col("high")).alias("high_cost_usd"),
    )


def _find_cheaper_colder_classes(prices: DataFrame) -> DataFrame:
    """Return the price keys that have a cheaper, colder class in their region, with the cheapest as ``target``."""
    class_rank = array_position(lit(list(PRICED_CLASSES)), col("storage_class"))
    colder_window = (
        Window.partitionBy("region")
        .orderBy(class_rank)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    valid_prices = prices.filter((class_rank > 0) & col(PRICE_COLUMN).isNotNull())
    with_target = valid_prices.withColumn(
        "target",
        F.min(struct(PRICE_COLUMN, class_rank, "storage_class")).over(colder_window),
    )
    return with_target.filter(col("target")[PRICE_COLUMN] < col(PRICE_COLUMN))


def estimate_colder_class_savings(
    snapshots: DataFrame,
    prices: DataFrame,
    last_day: date,
    lookback_days: int = 30,
    min_observed_days: int = 20,
) -> DataFrame:
    """Estimate colder-class savings for usage keys whose size was constant in the days up to ``last_day``.

    Transition and retrieval fees are not included.
    """
    recent_snapshots = filter_by_date_range(
        snapshots, last_day - timedelta(days=lookback_days - 1), last_day
    )
    size = col("gibibytes")
    is_unchanged = (
        (F.min(size) == F.max(size))
        & (count("*") >= min_observed_days)
        & (F.max(DAY_COLUMN) == last_day)
    )
    idle_usage = (
        daily_usage(recent_snapshots.filter(col("storage_class").isin(*PRICED_CLASSES)))
        .groupBy(*USAGE_KEY)
        .agg(when(is_unchanged, F.max(size)).alias("gibibytes"))
        .filter(size > 0)
    )
    target = col("target")
    eligible_usage = join_prices(
        idle_usage, _find_cheaper_colder_classes(prices)
    ).filter(target.isNotNull())
    return eligible_usage.select(
        *USAGE_KEY,
        size,
        target["storage_class"].alias("target_class"),
        (size * col(PRICE_COLUMN)).alias("monthly_cost_usd"),
        (size * (col(PRICE_COLUMN) - target[PRICE_COLUMN])).alias("monthly_saving_usd"),
    )


def _match_deletions_fifo(timeline: DataFrame) -> DataFrame:
    """Split each size decrease of a usage key into lots by the day the data was added, in FIFO order.

    Additions and deletions are both mapped to offsets in cumulative GiB. The range between two adjacent
    offsets belongs to one addition and one deletion, so they can be matched with a sort instead of a join.
    """
    day_window = Window.partitionBy(*USAGE_KEY).orderBy(DAY_COLUMN)
    change = col("change")
    changes = timeline.withColumn(
        "change", col("gibibytes") - lag("gibibytes", default=0.0).over(day_window)
    )
    cumulative_added, cumulative_deleted = (
        F.sum(greatest(sign * change, lit(0.0))).over(day_window) for sign in (1, -1)
    )
    offsets = changes.filter(change != 0).withColumn(
        "mark", when(change > 0, cumulative_added).otherwise(cumulative_deleted)
    )

    offset_desc_window = Window.partitionBy(*USAGE_KEY).orderBy(desc("mark"))
    lots = offsets.withColumns(
        {
            "gibibytes": col("mark")
            - lead("mark", default=0.0).over(offset_desc_window),
            "arrived_on": F.min(when(change > 0, col(DAY_COLUMN))).over(
                offset_desc_window
            ),
            "deleted_on": F.min(when(change < 0, col(DAY_COLUMN))).over(
                offset_desc_window
            ),
        }
    )
    return lots.filter(col("deleted_on").isNotNull())


def early_deletion_fees(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate the GiB deleted, the GiB deleted early and the fee per month and cold-class usage key.

    Sizes show only net changes, so data replaced within a day is not detected. A usage key that ends counts
    as fully deleted. Data present on a project's first observed day is assumed to meet the minimum duration.
    """
    min_duration_by_class = create_map(
        *(lit(item) for pair in MIN_STORAGE_DURATION_DAYS.items() for item in pair)
    )
    remaining_days = min_duration_by_class[col("storage_class")] - datediff(
        "deleted_on", "arrived_on"
    )
    is_early = (col("arrived_on") > col("project_first_day")) & (remaining_days > 0)
    early_gib = when(is_early, col("gibibytes")).otherwise(0.0)
    lots = _match_deletions_fifo(
        build_usage_timeline(usage).filter(
            col("storage_class").isin(*MIN_STORAGE_DURATION_DAYS)
        )
    )
    return (
        join_prices(lots, prices)
        .groupBy(month_start("deleted_on").alias("usage_month"), *USAGE_KEY)
        .agg(
            F.sum("gibibytes").alias("deleted_gib"),
            F.sum(early_gib).alias("early_gib"),
            F.sum(
                early_gib * remaining_days / DAYS_PER_PRICE_MONTH * col(PRICE_COLUMN)
            ).alias("fee_usd"),
        )
    )
