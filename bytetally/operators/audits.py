"""Data quality audits for the cost report: SKU filtering, unpriced usage and duplicate snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exists, lit, struct

from bytetally.functions.choices import first_match
from bytetally.functions.skus import is_dual_region_only, is_specific_location
from bytetally.functions.times import utc_date
from bytetally.operators.history import count_copies
from bytetally.operators.pricing import (
    filter_storage_skus,
    flatten_skus,
    get_latest_price_export,
    get_max_price_per_key,
    build_price_candidates,
    get_storage_sku_predicates,
)
from bytetally.operators.skew import broadcast_if_small, inline_or_materialize
from bytetally.schemas import DAY_COLUMN, USAGE_KEY, PRICE_COLUMN, PRICE_KEY


def audit_sku_filters(pricing: DataFrame) -> DataFrame:
    """Report whether each SKU in the latest export sets a price and, if not, which rule filters it out."""
    skus = flatten_skus(get_latest_price_export(pricing))
    candidates = build_price_candidates(filter_storage_skus(skus))
    # Wrap the join key in a struct so that null regions also match.
    price_struct = struct(*PRICE_KEY, PRICE_COLUMN).alias("offer")
    max_prices = get_max_price_per_key(candidates).select(price_struct)
    # SKU ids are nullable and not unique. These three columns determine the disposition, so they are the join key.
    sku_key = ["description", "locations", PRICE_COLUMN]
    selected_skus = (
        candidates.select(*sku_key, price_struct)
        .join(max_prices, "offer", "left_semi")
        .select(*sku_key)
        .distinct()
    )

    predicates = get_storage_sku_predicates() | {
        "no_location": exists("locations", is_specific_location),
        "dual_region": ~is_dual_region_only(col("description")),
        "no_price": col(PRICE_COLUMN).isNotNull(),
        "outpriced": col("wins"),
    }
    disposition = first_match(
        [(~predicate.eqNullSafe(True), name) for name, predicate in predicates.items()],
        "sets_price",
    )
    return skus.join(
        selected_skus.withColumn("wins", lit(True)), sku_key, "left"
    ).select(
        "sku_id",
        col("description").alias("sku_description"),
        col(PRICE_COLUMN).alias("first_tier_usd"),
        disposition.alias("disposition"),
    )


def unpriced_usage(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the observed region and storage class pairs that have no price, with the reason and affected counts."""
    priced_keys = inline_or_materialize(
        prices.filter(col("region").isNotNull() & col(PRICE_COLUMN).isNotNull()).select(
            *PRICE_KEY
        )
    )
    unpriced_buckets = (
        snapshots.join(broadcast_if_small(priced_keys), list(PRICE_KEY), "left_anti")
        .groupBy(*USAGE_KEY)
        .agg(
            count("*").alias("snapshot_count"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    unpriced_keys = unpriced_buckets.groupBy(*PRICE_KEY).agg(
        F.sum("snapshot_count").alias("snapshot_count"),
        count_if(col("gcp_project").isNotNull() & col("bucket_name").isNotNull()).alias(
            "bucket_count"
        ),
        F.max("last_observed_at").alias("last_observed_at"),
    )
    for column in PRICE_KEY:
        unpriced_keys = unpriced_keys.join(
            priced_keys.select(
                column, lit(True).alias(f"{column}_is_priced")
            ).distinct(),
            column,
            "left",
        )
    reason = first_match(
        [
            (col("region").isNull() | col("storage_class").isNull(), "null_key"),
            (col("region_is_priced").isNull(), "region_not_listed"),
            (col("storage_class_is_priced").isNull(), "class_never_priced"),
        ],
        "class_not_in_region",
    )
    return unpriced_keys.select(
        *PRICE_KEY,
        reason.alias("reason"),
        "snapshot_count",
        "bucket_count",
        "last_observed_at",
    )


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each project and day that has exact duplicate rows or conflicting sizes for one observation."""
    by_observation = count_copies(snapshots).groupBy("observed_at", *USAGE_KEY)
    observation_counts = by_observation.agg(
        F.sum("copies").alias("rows"), count("*").alias("sizes")
    )
    daily_counts = observation_counts.groupBy(
        utc_date("observed_at").alias(DAY_COLUMN), "gcp_project"
    ).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("observation_count"),
        F.sum(col("rows") - col("sizes")).alias("repeated_rows"),
        count_if(col("sizes") > 1).alias("conflicting_observations"),
    )
    return daily_counts.filter(col("row_count") > col("observation_count"))
