"""Detect spikes in total storage spend and attribute each one to a few slices of the usage.

All amounts are monthly run rates at each day's prices, so both usage growth and price increases count.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from bytetally.operators.growth import with_median, with_median_abs_deviation
from bytetally.operators.lives import build_usage_timeline
from bytetally.operators.skew import broadcast_if_small, inline_or_materialize
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN, USAGE_KEY, PRICE_COLUMN
from bytetally.sources.scratch import materialize

# Grouping sets that define the candidate slices. A bucket name only identifies a bucket together with its project.
SLICE_DIMENSIONS = (
    ["region"],
    ["storage_class"],
    ["region", "storage_class"],
    ["gcp_project"],
    ["gcp_project", "region"],
    ["gcp_project", "storage_class"],
    ["gcp_project", "region", "storage_class"],
    [*BUCKET_KEY],
    [*USAGE_KEY],
)
# Extra weight on a slice's explained share per non-null dimension, so it outranks a broader slice that contains it.
SPECIFICITY_BONUS = 0.02
# Migrated data may be missing from the snapshots for this many days before it appears under its new usage key.
MOVE_DAYS = 3


def spend_changes(historical_cost: DataFrame) -> DataFrame:
    """Return the daily ``change_usd`` of each priced usage key, and the ``prior_usd`` it is measured from.

    Only movement outside the range of the last two observations counts as change, so recovering from a
    one-day dip is not an increase. A new key rises from zero and an ended key falls to zero; both changes
    are also reported as ``turnover_usd``. Cost is forward-filled across missed runs.
    """
    date_window = Window.partitionBy(*USAGE_KEY).orderBy(DAY_COLUMN)
    # Fall back to the current price, so that a previously unpriced key getting a price is not a cost increase.
    lagged_costs = [
        lag("gibibytes", n).over(date_window)
        * coalesce(lag(PRICE_COLUMN, n).over(date_window), PRICE_COLUMN)
        for n in (1, 2)
    ]
    cost = col("gibibytes") * col(PRICE_COLUMN)
    is_start = lagged_costs[0].isNull()
    is_end = col("is_end")
    clamped_cost = least(greatest(cost, least(*lagged_costs)), greatest(*lagged_costs))
    # build_usage_timeline materializes its input, so select only the required columns.
    priced_sizes = historical_cost.select(
        DAY_COLUMN, *USAGE_KEY, "gibibytes", PRICE_COLUMN
    )
    timeline = build_usage_timeline(priced_sizes, end_silent_projects=True).withColumns(
        {
            "prior_usd": when(is_start, 0.0)
            .when(is_end, lagged_costs[0])
            .otherwise(clamped_cost),
            "turns_over": is_start | is_end,
        }
    )

    missed_days = when(is_end, 0).otherwise(datediff("until", DAY_COLUMN) - 1)
    filled_timeline = timeline.filter(cost.isNotNull()).withColumn(
        "age", explode(sequence(lit(0), missed_days))
    )
    prior_cost = when(col("age") == 0, col("prior_usd")).otherwise(cost)
    return filled_timeline.select(
        date_add(DAY_COLUMN, "age").alias(DAY_COLUMN),
        *USAGE_KEY,
        prior_cost.alias("prior_usd"),
        (cost - prior_cost).alias("change_usd"),
        when(col("turns_over"), cost - prior_cost).otherwise(0.0).alias("turnover_usd"),
    )


def find_spikes(
    changes: DataFrame,
    mad_multiplier: float = 6.0,
    min_share: float = 0.005,
    baseline_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Return the days whose ``rise_usd`` is anomalously high relative to ``usual_rise_usd``, its trailing median.

    The excess must be more than ``mad_multiplier`` median absolute deviations and more than ``min_share`` of spend.
    The rise is net of all decreases. New usage keys are discounted to the extent that they replace recently ended ones.
    """
    aggregations = F.sum("prior_usd").alias("estate_usd"), F.sum("change_usd").alias(
        "rise_usd"
    )
    daily_totals = inline_or_materialize(
        changes.groupBy(DAY_COLUMN).agg(
            *aggregations, F.sum("turnover_usd").alias("turnover_usd")
        )
    )
    # Fan out each day's rise to the baselines of the following days.
    day_offset = explode(sequence(lit(1), lit(baseline_days)))
    by_target_day = daily_totals.withColumn("later", day_offset).groupBy(
        date_add(DAY_COLUMN, "later").alias(DAY_COLUMN)
    )
    in_transit = -F.sum(
        when(col("later") <= MOVE_DAYS, col("turnover_usd")).otherwise(0.0)
    )
    baselines = by_target_day.agg(
        collect_list("rise_usd").alias("rises"), in_transit.alias("in_transit_usd")
    )
    with_baseline = daily_totals.join(
        baselines.filter(array_size("rises") >= min_baseline_days), DAY_COLUMN
    )
    with_stats = with_median_abs_deviation(
        with_median(with_baseline, "rises", "usual_rise_usd"),
        "rises",
        "usual_rise_usd",
        "spread",
    )
    threshold = greatest(mad_multiplier * col("spread"), min_share * col("estate_usd"))
    new_spend = col("rise_usd") - greatest(
        least("turnover_usd", "in_transit_usd"), lit(0.0)
    )
    is_spike = (new_spend > 0) & (new_spend - col("usual_rise_usd") > threshold)
    return with_stats.filter(is_spike).select(
        DAY_COLUMN, "estate_usd", "rise_usd", "usual_rise_usd"
    )


def _select_best_slices(shares: DataFrame, min_explained: float) -> DataFrame:
    """For each day, select the slice whose share of the excess most exceeds its share of the spend."""
    slices = shares.groupingSets(
        [[DAY_COLUMN, *columns] for columns in SLICE_DIMENSIONS], DAY_COLUMN, *USAGE_KEY
    ).agg(
        F.sum("explained_share").alias("explained_share"),
        F.sum("spend_share").alias("spend_share"),
    )
    dimension_count = sum(col(column).isNotNull().cast("int") for column in USAGE_KEY)
    score = col("explained_share") * (1 + SPECIFICITY_BONUS * dimension_count) - col(
        "spend_share"
    )
    best_slice = F.max(
        struct(score.alias("score"), *USAGE_KEY, "explained_share", "spend_share")
    ).alias("best")
    candidates = slices.filter(col("explained_share") > min_explained)
    return (
        candidates.groupBy(DAY_COLUMN)
        .agg(best_slice)
        .select(DAY_COLUMN, "best.*")
        .drop("score")
    )


def _exclude_slices(shares: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the rows outside each day's selected slice. Days without a slice are dropped."""
    slice_keys = slices.select(DAY_COLUMN, struct(*USAGE_KEY).alias("slice"))
    mismatches = [col("slice")[column] != col(column) for column in USAGE_KEY]
    return (
        shares.join(broadcast_if_small(slice_keys), DAY_COLUMN)
        .filter(greatest(*mismatches))
        .drop("slice")
    )


def explain_spikes(
    historical_cost: DataFrame, max_slices: int = 3, min_explained: float = 0.1
) -> DataFrame:
    """Return one row per spike and contributing slice. A null slice column is a wildcard.

    Each usage key is expected to grow in proportion to total spend, and its excess is any increase beyond
    that. Slices are selected greedily, each from the keys that earlier slices did not cover, so their
    ``explained_share`` is additive. Every slice after the first must explain more than ``min_explained``.
    """
    changes = materialize(spend_changes(historical_cost))
    spikes = broadcast_if_small(find_spikes(changes))
    excess = col("rise_usd") - col("usual_rise_usd")
    spend_share = coalesce(try_divide("prior_usd", "estate_usd"), lit(0.0))
    explained_share = (col("change_usd") - spend_share * col("usual_rise_usd")) / excess
    shares = changes.join(spikes, DAY_COLUMN).select(
        DAY_COLUMN,
        *USAGE_KEY,
        spend_share.alias("spend_share"),
        explained_share.alias("explained_share"),
    )

    ranked_slices = []
    for rank in range(1, max_slices + 1):
        best_slices = inline_or_materialize(
            _select_best_slices(shares, min_explained if ranked_slices else 0.0)
        )
        ranked_slices.append(best_slices.withColumn("slice_rank", lit(rank)))
        shares = _exclude_slices(shares, best_slices)
    return (
        reduce(DataFrame.unionByName, ranked_slices)
        .join(spikes, DAY_COLUMN)
        .select(
            col(DAY_COLUMN).alias("spike_date"),
            "estate_usd",
            "rise_usd",
            "usual_rise_usd",
            "slice_rank",
            *USAGE_KEY,
            (col("explained_share") * excess).alias("slice_excess_usd"),
            "explained_share",
            "spend_share",
        )
        .orderBy("spike_date", "slice_rank")
    )
