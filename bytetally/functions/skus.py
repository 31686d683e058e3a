"""Column expressions for identifying at-rest storage SKUs and extracting their region, storage class and price."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, lower, nullif, regexp_extract, when

from bytetally.functions.choices import first_word_match

# Price list values and keywords that distinguish at-rest storage SKUs from other charges.
STORAGE_SERVICE = "Cloud Storage"
STORAGE_UNIT = "GIBIBYTE_MONTH"
STORAGE_WORD = "Storage"
EXCLUDED_WORDS = (
    "Operations",
    "Network",
    "Egress",
    "Retrieval",
    "Replication",
    "Autoclass",
)
GLOBAL_LOCATION = "global"
MULTI_REGION_WORD = "Multi-region"
DUAL_REGION_WORD = "Dual-region"
MULTI_REGION_NAME = r"(\w+)\s+Multi-region"

# SKU description keyword -> storage class reported by monitoring. The first matching entry takes precedence.
MULTI_REGIONAL = "MULTI_REGIONAL"
REPORTED_CLASSES = {
    MULTI_REGION_WORD: MULTI_REGIONAL,
    "Nearline": "NEARLINE",
    "Coldline": "COLDLINE",
    "Archive": "ARCHIVE",
    "Standard": "REGIONAL",
}
BILLED_CLASSES = {
    keyword: keyword.upper()
    for keyword in ("Nearline", "Coldline", "Archive", "Standard")
}
UNKNOWN_CLASS = "UNKNOWN"


def has_excluded_word(description: Column) -> Column:
    """Check whether a description refers to a charge other than at-rest storage."""
    return reduce(
        operator.or_, (description.contains(keyword) for keyword in EXCLUDED_WORDS)
    )


def is_dual_region_only(description: Column) -> Column:
    """Check whether a SKU is dual-region storage, which monitoring cannot distinguish from multi-region storage."""
    return description.contains(DUAL_REGION_WORD) & ~description.contains(
        MULTI_REGION_WORD
    )


def is_specific_location(location: Column) -> Column:
    """Check whether an entry in a SKU's region list is a location other than ``global``. Null for null input."""
    return location != GLOBAL_LOCATION


def first_tier_price(tiers: Column) -> Column:
    """Return the price of the first listed tier, even if it is free, or null if there are no tiers."""
    return get(tiers, 0)["usd_amount"]


def class_key(description: Column) -> Column:
    """Return the storage class join key that matches this SKU to snapshots."""
    return first_word_match(description, REPORTED_CLASSES, UNKNOWN_CLASS)


def region_key(description: Column, location: Column) -> Column:
    """Return the region join key that matches this SKU to snapshots.

    Multi-region SKUs list their member regions, but their buckets report the multi-region name, which appears
    only in the description. If the name is missing, the key is null and matches no snapshots.
    """
    multi_region_name = nullif(
        regexp_extract(description, MULTI_REGION_NAME, 1), lit("")
    )
    return when(
        description.contains(MULTI_REGION_WORD), lower(multi_region_name)
    ).otherwise(location)


def billed_class(description: Column) -> Column:
    """Return the storage class a SKU actually bills for, multi-region or not. Null if the description is null."""
    return when(
        description.isNotNull(),
        first_word_match(description, BILLED_CLASSES, UNKNOWN_CLASS),
    )
