"""From the provider's nested price list to one price per region and storage class."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    explode,
    lit,
    raise_error,
    when,
)

from bytetally.functions import skus as sku
from bytetally.operators.skew import broadcast_if_small
from bytetally.schemas import PRICE_COLUMN, PRICE_KEY


def flatten_skus(pricing: DataFrame) -> DataFrame:
    """The price list with flat column names, and each SKU's first-tier price."""
    return pricing.select(
        "export_time",
        "pricing_unit",
        col("service.description").alias("service"),
        col("sku.id").alias("sku_id"),
        col("sku.description").alias("description"),
        col("geo_taxonomy.regions").alias("locations"),
        col("list_price.tiered_rates").alias("tiers"),
        sku.first_tier_price(col("list_price.tiered_rates")).alias(PRICE_COLUMN),
    )


def get_latest_price_export(pricing: DataFrame) -> DataFrame:
    """The rows of the newest export, whichever services it covers."""
    return pricing.filter(
        col("export_time") == pricing.select(F.max("export_time")).scalar()
    )


def get_storage_sku_predicates() -> dict[str, Column]:
    """What a flat SKU must pass to count as at-rest storage, keyed by what it is when it fails."""
    description = col("description")
    return {
        "other_service": col("service") == sku.STORAGE_SERVICE,
        "other_unit": col("pricing_unit") == sku.STORAGE_UNIT,
        "not_storage": description.contains(sku.STORAGE_WORD),
        "excluded_word": ~sku.has_excluded_word(description),
    }


def filter_storage_skus(skus: DataFrame) -> DataFrame:
    """The flat SKUs that charge by the GiB-month for bytes at rest."""
    for test in get_storage_sku_predicates().values():
        skus = skus.filter(test)
    return skus


def require_tiers(skus: DataFrame) -> DataFrame:
    """Fail the job on a SKU with an empty tier list: the export is damaged, and so would the prices be."""
    error = raise_error(
        concat(lit("storage SKU has an empty tier list: "), col("description"))
    )
    return skus.filter(when(array_size("tiers") == 0, error).otherwise(True))


def explode_sku_regions(skus: DataFrame) -> DataFrame:
    """One row per SKU and listed ``location``; a SKU that lists none disappears."""
    return skus.withColumn("location", explode("locations"))


def drop_global_locations(located: DataFrame) -> DataFrame:
    """Without the null and ``global`` locations, where no bucket can be."""
    return located.filter(sku.is_specific_location(col("location")))


def drop_dual_region(skus: DataFrame) -> DataFrame:
    """Without dual-region SKUs. Their buckets report as multi-region and are estimated as such."""
    return skus.filter(~sku.is_dual_region_only(col("description")))


def build_price_candidates(storage_skus: DataFrame) -> DataFrame:
    """Every price that flat storage SKUs offer, under the region and class that snapshots carry."""
    located = drop_global_locations(explode_sku_regions(drop_dual_region(storage_skus)))
    description = col("description")
    return located.withColumns(
        {
            "region": sku.region_key(description, col("location")),
            "storage_class": sku.class_key(description),
        }
    )


def get_latest_price_candidates(pricing: DataFrame) -> DataFrame:
    """The price candidates of the newest export."""
    return build_price_candidates(
        require_tiers(
            filter_storage_skus(flatten_skus(get_latest_price_export(pricing)))
        )
    )


def get_max_price_per_key(candidates: DataFrame, *also_by: str) -> DataFrame:
    """The highest candidate of each key. Metrics hide a multi-region bucket's class, so this errs high."""
    return candidates.groupBy(*also_by, *PRICE_KEY).agg(
        F.max(PRICE_COLUMN).alias(PRICE_COLUMN)
    )


def build_price_lookup(pricing: DataFrame) -> DataFrame:
    """The newest monthly price per GiB, unique on region and storage class."""
    return get_max_price_per_key(get_latest_price_candidates(pricing))


class MaterializedPrices(NamedTuple):
    """A lookup that has been computed and measured, so that attaching it again runs no job."""

    lookup: DataFrame


def materialize_prices(prices: DataFrame | MaterializedPrices) -> MaterializedPrices:
    """Compute a lookup once for repeated use, and decide by its size whether it is broadcast."""
    return (
        prices
        if isinstance(prices, MaterializedPrices)
        else MaterializedPrices(broadcast_if_small(prices))
    )


def join_prices(rows: DataFrame, prices: DataFrame | MaterializedPrices) -> DataFrame:
    """Add the columns of a lookup by region and class. Unmatched rows stay: unpriced is null, not free."""
    return rows.join(materialize_prices(prices).lookup, list(PRICE_KEY), "left")
