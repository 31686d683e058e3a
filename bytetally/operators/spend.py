"""Convert monthly rates to spend, and compute chargeback, running totals, subtotals and rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    dayofmonth,
    last_day,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from bytetally.functions.times import days_in_month, month_start
from bytetally.operators.pricing import join_prices
from bytetally.operators.skew import with_running_sums
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN, USAGE_KEY, PRICE_COLUMN
from bytetally.sources.scratch import materialize

PROJECT_MONTH_KEY = ("usage_month", "gcp_project")


def with_gib_months(usage: DataFrame) -> DataFrame:
    """Add ``usage_month`` and ``gib_months``, the day's size prorated by the number of days in the month."""
    return usage.withColumns(
        {
            "usage_month": month_start(DAY_COLUMN),
            "gib_months": col("gibibytes") / days_in_month(DAY_COLUMN),
        }
    )


def compute_daily_spend(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Join daily usage to prices and add GiB-months and ``spend_usd``, which is null for unpriced usage."""
    return with_gib_months(join_prices(usage, prices)).withColumn(
        "spend_usd", col("gib_months") * col(PRICE_COLUMN)
    )


def _spend_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("gib_months", "spend_usd")]


def monthly_spend_by_bucket(daily_spend: DataFrame) -> DataFrame:
    """Aggregate spend, total usage and unpriced usage by bucket and calendar month."""
    # A bitmask with one bit per day of the month counts distinct days without a second shuffle.
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth(DAY_COLUMN))
    unpriced_gib_months = when(col(PRICE_COLUMN).isNull(), col("gib_months")).otherwise(
        0.0
    )
    return daily_spend.groupBy("usage_month", *BUCKET_KEY).agg(
        bit_count(bit_or(day_bit)).alias("observed_days"),
        F.sum("gib_months").alias("gib_months"),
        F.sum(unpriced_gib_months).alias("unpriced_gib_months"),
        F.sum("spend_usd").alias("spend_usd"),
    )


def filter_billable_buckets(monthly_spend: DataFrame) -> DataFrame:
    """Return the bucket-months with positive spend, excluding free and unpriced ones."""
    return monthly_spend.filter(col("spend_usd") > 0).select(
        "usage_month", *BUCKET_KEY, "spend_usd"
    )


def compute_project_month_to_date(daily_spend: DataFrame) -> DataFrame:
    """Compute each project's daily spend, month-to-date total and month-end projection at that day's rate."""
    priced_spend = daily_spend.filter(col(PRICE_COLUMN).isNotNull())
    daily_totals = priced_spend.groupBy("gcp_project", DAY_COLUMN).agg(
        F.sum("spend_usd").alias("spend_usd")
    )
    month_to_date = F.sum("spend_usd").over(
        Window.partitionBy("gcp_project", month_start(DAY_COLUMN)).orderBy(DAY_COLUMN)
    )
    days_remaining = datediff(last_day(DAY_COLUMN), DAY_COLUMN)
    return daily_totals.withColumn("month_to_date_usd", month_to_date).withColumn(
        "projected_month_usd",
        col("month_to_date_usd") + col("spend_usd") * days_remaining,
    )


def spend_cube(daily_spend: DataFrame) -> DataFrame:
    """Aggregate monthly usage, spend and exact bucket counts for every combination of project, region and class.

    Daily rows are pre-aggregated by month before the grouping sets expand them. Subtotals are then computed
    per bucket, so buckets can be counted with a plain row count instead of a distinct count.
    """
    monthly_totals = daily_spend.groupBy("usage_month", *USAGE_KEY).agg(
        *_spend_aggregates()
    )
    dimension_sets = ([], ["region"], ["storage_class"], ["region", "storage_class"])
    bucket_subtotals = monthly_totals.groupingSets(
        [["usage_month", *BUCKET_KEY, *dimensions] for dimensions in dimension_sets],
        "usage_month",
        *USAGE_KEY
    ).agg(*_spend_aggregates())
    base_cols = ["usage_month", "region", "storage_class"]
    return bucket_subtotals.groupingSets(
        [base_cols, [*base_cols, "gcp_project"]],
        *PROJECT_MONTH_KEY,
        "region",
        "storage_class"
    ).agg(count("*").alias("bucket_count"), *_spend_aggregates())


def _spend_desc() -> Column:
    # Floating-point sums vary in their last digits between runs; rounding keeps the sort order stable.
    return F.round("spend_usd", 6).desc()


def top_buckets_per_project(monthly_spend: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` buckets by spend per project and month, with their share of the project's spend.

    Spark applies the rank limit in each task before the shuffle, so even a very large project shuffles few rows.
    """
    billable_buckets = filter_billable_buckets(monthly_spend)
    rank_window = Window.partitionBy(*PROJECT_MONTH_KEY).orderBy(
        _spend_desc(), "bucket_name"
    )
    top_buckets = billable_buckets.withColumn(
        "spend_rank", row_number().over(rank_window)
    ).filter(col("spend_rank") <= top_n)
    project_totals = billable_buckets.groupBy(*PROJECT_MONTH_KEY).agg(
        F.sum("spend_usd").alias("project_usd")
    )
    share = col("spend_usd") / col("project_usd")
    return top_buckets.join(project_totals, list(PROJECT_MONTH_KEY)).select(
        *PROJECT_MONTH_KEY,
        "spend_rank",
        "bucket_name",
        "spend_usd",
        share.alias("project_share")
    )


def compute_spend_concentration(monthly_spend: DataFrame) -> DataFrame:
    """Rank each month's billable buckets by descending spend and add their cumulative share of the total.

    A month contains the buckets of all projects, so it is range-partitioned for ranking. Range boundaries are
    sampled, so the partition IDs are materialized to keep them consistent across later stages and task retries.
    """
    order = [_spend_desc(), *map(col, BUCKET_KEY)]
    partitioned_df = filter_billable_buckets(monthly_spend).repartitionByRange(
        "usage_month", *order
    )
    ranked_df = with_running_sums(
        materialize(partitioned_df.withColumn("range", spark_partition_id())),
        group=["usage_month"],
        block="range",
        order=order,
        sums={"spend_rank": lit(1), "cumulative_usd": col("spend_usd")},
    )
    share = col("cumulative_usd") / col("cumulative_usd_final")
    return ranked_df.select(
        "usage_month",
        *BUCKET_KEY,
        "spend_usd",
        "spend_rank",
        share.alias("cumulative_share")
    )
