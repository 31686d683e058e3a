"""Estimate the savings from moving to a colder storage class, net of retrieval, early deletion and transition fees."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    struct,
)

from bytetally.functions.units import bytes_to_gib
from bytetally.operators.estimates import (
    DAYS_PER_PRICE_MONTH,
    MIN_STORAGE_DURATION_DAYS,
    PRICED_CLASSES,
)
from bytetally.operators.pricing import join_prices
from bytetally.operators.usage import daily_usage, filter_by_date_range
from bytetally.schemas import USAGE_KEY, PRICE_COLUMN, PRICE_KEY

OBJECTS_PER_FEE_UNIT = 1_000


class StorageClassTerms(NamedTuple):
    """Minimum storage duration and fee for each priced class, ordered from warmest to coldest.

    The same fee applies per GiB retrieved and per 1,000 objects transitioned into the class.
    """

    minimum_stay_days: Sequence[int] = tuple(
        MIN_STORAGE_DURATION_DAYS.get(name, 0) for name in PRICED_CLASSES
    )
    fees_usd: Sequence[float] = (0.0, 0.01, 0.02, 0.05)


def _summarize_activity(activity: DataFrame, terms: StorageClassTerms) -> DataFrame:
    """Return, per usage key, the GiB read, the peak object count and the early deletion GiB-months under each class."""

    def non_negative(column: str) -> Column:
        return greatest(col(column), lit(0))

    def early_deletion_gib_months(min_duration_days: int) -> Column:
        remaining_days = greatest(
            min_duration_days - non_negative("deleted_age_days"), lit(0)
        )
        return F.sum(
            bytes_to_gib(non_negative("bytes_deleted"))
            * remaining_days
            / DAYS_PER_PRICE_MONTH
        )

    return (
        activity.distinct()
        .groupBy(*USAGE_KEY)
        .agg(
            F.sum(bytes_to_gib(non_negative("bytes_read"))).alias("read_gib"),
            F.max(non_negative("object_count")).alias("objects"),
            array(*map(early_deletion_gib_months, terms.minimum_stay_days)).alias(
                "unserved"
            ),
        )
    )


def _colder_class_prices(prices: DataFrame) -> DataFrame:
    """Return each class's price as ``present``, and the prices of the colder classes in its region as ``targets``."""
    class_index = (
        array_position(lit(list(PRICED_CLASSES)), col("storage_class")) - 1
    ).alias("coldness")
    class_price = struct("storage_class", class_index, PRICE_COLUMN)
    colder_window = (
        Window.partitionBy("region")
        .orderBy(class_index)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    valid_prices = prices.filter((class_index >= 0) & col(PRICE_COLUMN).isNotNull())
    return valid_prices.select(
        *PRICE_KEY,
        class_price.alias("present"),
        collect_list(class_price).over(colder_window).alias("targets"),
    )


def estimate_net_savings(
    snapshots: DataFrame,
    activity: DataFrame,
    prices: DataFrame,
    as_of_date: date,
    lookback_days: int = 30,
    horizon_months: int = 12,
    terms: StorageClassTerms = StorageClassTerms(),
) -> DataFrame:
    """Estimate the net saving over ``horizon_months`` for each usage key and colder class; negative means a loss.

    Reads and deletions in the ``lookback_days`` up to ``as_of_date`` are assumed to recur every month. Usage keys
    with no activity rows in that period are excluded, since their access pattern is unknown.
    """
    if any(len(values) != len(PRICED_CLASSES) for values in terms):
        raise ValueError(
            f"need a minimum stay and a fee for each of {', '.join(PRICED_CLASSES)}"
        )
    size = col("gibibytes")
    has_colder_class = col("storage_class").isin(*PRICED_CLASSES[:-1])
    current_usage = daily_usage(
        filter_by_date_range(snapshots, as_of_date, as_of_date).filter(has_colder_class)
    ).filter(size > 0)
    recent_activity = activity.filter(
        has_colder_class
        & col("activity_date").between(
            as_of_date - timedelta(days=lookback_days - 1), as_of_date
        )
    )
    candidates = join_prices(
        current_usage.join(
            _summarize_activity(recent_activity, terms), list(USAGE_KEY)
        ),
        _colder_class_prices(prices),
    )

    def get_fee(class_price: Column) -> Column:
        return lit(list(terms.fees_usd))[class_price["coldness"]]

    def compute_monthly_costs(class_price: Column) -> dict[str, Column]:
        return {
            "storage_change_usd": size * class_price[PRICE_COLUMN],
            "retrieval_change_usd": col("read_gib") * get_fee(class_price),
            "early_deletion_change_usd": col("unserved")[class_price["coldness"]]
            * class_price[PRICE_COLUMN],
        }

    target = col("target")
    current_costs = compute_monthly_costs(col("present"))
    cost_deltas = {
        name: cost - current_costs[name]
        for name, cost in compute_monthly_costs(target).items()
    }
    transition_cost = get_fee(target) * col("objects") / OBJECTS_PER_FEE_UNIT
    return candidates.withColumn("target", explode("targets")).select(
        *USAGE_KEY,
        target["storage_class"].alias("target_class"),
        size,
        *(delta.alias(name) for name, delta in cost_deltas.items()),
        transition_cost.alias("transition_usd"),
        (-horizon_months * sum(cost_deltas.values()) - transition_cost).alias(
            "net_saving_usd"
        ),
    )
