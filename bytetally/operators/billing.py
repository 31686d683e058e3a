"""The provider's bill beside the estimates: allocation, reconciliation and what the bill reveals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from bytetally.functions.choices import first_match
from bytetally.functions.skus import (
    DUAL_REGION_WORD,
    MULTI_REGIONAL,
    STORAGE_UNIT,
    billed_class,
)
from bytetally.functions.times import month_start
from bytetally.functions.units import MICROS_PER_USD
from bytetally.operators.pricing import flatten_skus
from bytetally.operators.skew import broadcast_if_small, materialize_for_join
from bytetally.operators.spend import PROJECT_MONTH_KEY, filter_billable_buckets
from bytetally.operators.usage import get_usable_snapshots
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN
from bytetally.sources.scratch import materialize


def filter_storage_lines(lines: DataFrame) -> DataFrame:
    """The billing lines that charge for stored bytes, not for requests."""
    return lines.filter(col("pricing_unit") == STORAGE_UNIT)


def _aggregate_charges(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``cost_micros`` of each key, credits included. A line that was exported twice counts once."""
    once = (
        lines.withColumn("usage_month", month_start("usage_date"))
        .select("line_id", *key, "cost_micros")
        .distinct()
    )
    return once.groupBy(*key).agg(F.sum("cost_micros").alias("cost_micros"))


def monthly_bills(lines: DataFrame) -> DataFrame:
    """The ``billed_usd`` of each month and project; the null project is one too."""
    billed = col("cost_micros") / MICROS_PER_USD
    return _aggregate_charges(lines, PROJECT_MONTH_KEY).select(
        *PROJECT_MONTH_KEY, billed.alias("billed_usd")
    )


def filter_to_billed_months(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of the months that have billing lines.

    The months are fetched first: as constants they filter the history at the scan, before any shuffle.
    """
    months = [
        row[0] for row in lines.select(month_start("usage_date")).distinct().collect()
    ]
    return usage.filter(col("usage_month").isin(months))


def allocate_billed_cost(lines: DataFrame, monthly_spend: DataFrame) -> DataFrame:
    """Split the charges that name no bucket among the project's buckets, by their estimated spend.

    A pool that no bucket can take stays whole, under a null bucket, so the rows add up to the bill.
    """
    unassigned = lines.filter(col("bucket_name").isNull())
    receivers = materialize(
        filter_billable_buckets(filter_to_billed_months(monthly_spend, unassigned))
    )
    totals = receivers.groupBy(*PROJECT_MONTH_KEY).agg(
        F.sum("spend_usd").alias("project_usd")
    )
    pools = materialize_for_join(
        monthly_bills(unassigned).join(totals, list(PROJECT_MONTH_KEY), "left")
    )

    # Only an inner join lets a project with very many buckets be split among tasks.
    shared = receivers.join(pools, list(PROJECT_MONTH_KEY)).withColumn(
        "share", col("spend_usd") / col("project_usd")
    )
    whole = pools.filter(col("project_usd").isNull()).withColumn("share", lit(1.0))
    return shared.unionByName(whole, allowMissingColumns=True).select(
        *PROJECT_MONTH_KEY,
        "bucket_name",
        "share",
        (col("billed_usd") * col("share")).alias("allocated_usd"),
    )


def reconcile_with_bill(
    lines: DataFrame, spend: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Each project's estimated storage spend against its bill, for the months that have been billed."""
    lines = filter_storage_lines(lines)
    estimates = filter_to_billed_months(spend, lines).filter(
        col("spend_usd").isNotNull()
    )
    both = (
        estimates.select(*PROJECT_MONTH_KEY, "spend_usd")
        .unionByName(monthly_bills(lines), allowMissingColumns=True)
        .groupBy(*PROJECT_MONTH_KEY)
        .agg(
            F.sum("spend_usd").alias("estimated_usd"),
            F.sum("billed_usd").alias("billed_usd"),
        )
    )
    estimated = col("estimated_usd")
    billed = col("billed_usd")
    status = first_match(
        [
            (estimated.isNull(), "no_estimate"),
            (billed.isNull(), "not_billed"),
            (F.abs(estimated - billed) <= tolerance * F.abs(billed), "match"),
            (estimated > billed, "over"),
        ],
        "under",
    )
    return both.withColumns({"ratio": try_divide(estimated, billed), "status": status})


def unobserved_charges(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The buckets that were billed for days on which they have no usable snapshot, per month.

    No estimate can include these charges, so they explain part of any shortfall against the bill.
    """
    named = filter_storage_lines(lines).dropna(subset=BUCKET_KEY)
    seen = get_usable_snapshots(snapshots).withColumn(
        "usage_month", month_start(DAY_COLUMN)
    )
    observations = filter_to_billed_months(seen, named).select(
        *BUCKET_KEY, col(DAY_COLUMN).alias("usage_date")
    )
    days = (
        _aggregate_charges(named, [*BUCKET_KEY, "usage_date"])
        .unionByName(observations, allowMissingColumns=True)
        .groupBy(*BUCKET_KEY, "usage_date")
        .agg(
            F.sum("cost_micros").alias("cost_micros"),
            every(col("cost_micros").isNotNull()).alias("unseen"),
        )
        .filter(col("cost_micros").isNotNull())
    )
    months = days.groupBy(
        month_start("usage_date").alias("usage_month"), *BUCKET_KEY
    ).agg(
        count("*").alias("billed_days"),
        count_if("unseen").alias("unobserved_days"),
        (F.sum("cost_micros") / MICROS_PER_USD).alias("billed_usd"),
        (F.sum(when(col("unseen"), col("cost_micros"))) / MICROS_PER_USD).alias(
            "unobserved_usd"
        ),
    )
    return months.filter(col("unobserved_days") > 0)


def _latest_sku_descriptions(pricing: DataFrame) -> DataFrame:
    described = flatten_skus(pricing).dropna(
        subset=["export_time", "sku_id", "description"]
    )
    newest = F.min(struct(-unix_micros("export_time"), "description"))["description"]
    return described.groupBy("sku_id").agg(newest.alias("description"))


def multi_region_billed_class(
    snapshots: DataFrame, lines: DataFrame, pricing: DataFrame
) -> DataFrame:
    """The real class of each multi-region bucket, and whether it is dual-region, from its main billed SKU."""
    buckets = (
        snapshots.filter(col("storage_class") == MULTI_REGIONAL)
        .select(*BUCKET_KEY)
        .dropna()
        .distinct()
    )
    charges = _aggregate_charges(
        filter_storage_lines(lines).dropna(subset=BUCKET_KEY), [*BUCKET_KEY, "sku_id"]
    )
    main_sku = F.min(struct(-col("cost_micros"), "sku_id"))["sku_id"]
    billed = buckets.join(
        charges.groupBy(*BUCKET_KEY).agg(main_sku.alias("sku_id")),
        list(BUCKET_KEY),
        "left",
    )
    description = col("description")
    return billed.join(
        broadcast_if_small(_latest_sku_descriptions(pricing)), "sku_id", "left"
    ).select(
        *BUCKET_KEY,
        "sku_id",
        billed_class(description).alias("billed_class"),
        description.contains(DUAL_REGION_WORD).alias("is_dual_region"),
    )
