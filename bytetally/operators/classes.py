"""Storage class breakdown per project, and detection of transitions to colder classes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from bytetally.operators.usage import get_usable_snapshots
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN

# The classes that lifecycle rules move data through, from warm to cold.
LIFECYCLE_CLASSES = ("STANDARD", "REGIONAL", "NEARLINE", "COLDLINE", "ARCHIVE")

CLASS_MIX_COLUMNS = {
    "standard_gib": ("REGIONAL", "STANDARD"),
    "multi_regional_gib": ("MULTI_REGIONAL",),
    "nearline_gib": ("NEARLINE",),
    "coldline_gib": ("COLDLINE",),
    "archive_gib": ("ARCHIVE",),
}


def compute_class_mix(usage: DataFrame) -> DataFrame:
    """Pivot each project's daily usage by storage class and add the share stored in cold classes."""
    storage_class = col("storage_class")

    def sum_gib_where(condition: Column) -> Column:
        return F.sum(when(condition, col("gibibytes")).otherwise(0.0))

    known_classes = [name for names in CLASS_MIX_COLUMNS.values() for name in names]
    class_mix = usage.groupBy(DAY_COLUMN, "gcp_project").agg(
        *(
            sum_gib_where(storage_class.isin(*names)).alias(column)
            for column, names in CLASS_MIX_COLUMNS.items()
        ),
        sum_gib_where(~storage_class.isin(known_classes)).alias("other_gib"),
        F.sum("gibibytes").alias("total_gib"),
    )
    cold_gib = col("nearline_gib") + col("coldline_gib") + col("archive_gib")
    return class_mix.withColumn("cold_share", try_divide(cold_gib, "total_gib"))


def _max_positive_class_amount(amounts: list[Column]) -> Column:
    """Return the largest positive amount as a struct, given one per lifecycle class. Ties go to the warmer class."""

    def build_candidate(class_index: int, amount: Column) -> Column:
        fields = (
            amount.alias("gib"),
            lit(-class_index).alias("warmth"),
            lit(LIFECYCLE_CLASSES[class_index]).alias("name"),
        )
        return when(amount > 0, struct(*fields))

    return greatest(
        *(
            build_candidate(class_index, amount)
            for class_index, amount in enumerate(amounts)
        )
    )


def class_transitions(snapshots: DataFrame) -> DataFrame:
    """Find the days on which one storage class of a bucket shrank while a colder one grew."""
    bucket_region_key = (*BUCKET_KEY, "region")
    storage_class = col("storage_class")
    pivoted = (
        get_usable_snapshots(snapshots)
        .filter(storage_class.isin(*LIFECYCLE_CLASSES))
        .groupBy(*bucket_region_key, DAY_COLUMN)
        .agg(
            *(
                F.max(when(storage_class == name, col("gibibytes"))).alias(name)
                for name in LIFECYCLE_CLASSES
            )
        )
    )
    day_window = Window.partitionBy(*bucket_region_key).orderBy(DAY_COLUMN)
    deltas = pivoted.withColumns(
        {name: col(name) - lag(name).over(day_window) for name in LIFECYCLE_CLASSES}
        | {"previous_day": lag(DAY_COLUMN).over(day_window)}
    )
    daily_decreases = deltas.filter(
        (col("previous_day") == date_sub(DAY_COLUMN, 1))
        & (least(*LIFECYCLE_CLASSES) < 0)
    )

    largest_decreases = daily_decreases.withColumn(
        "fall", _max_positive_class_amount([-col(name) for name in LIFECYCLE_CLASSES])
    )
    colder_deltas = [
        when(col("fall.warmth") > -class_index, col(name))
        for class_index, name in enumerate(LIFECYCLE_CLASSES)
    ]
    transitions = largest_decreases.withColumn(
        "rise", _max_positive_class_amount(colder_deltas)
    ).filter(col("rise").isNotNull())
    return transitions.select(
        *bucket_region_key,
        DAY_COLUMN,
        col("fall.name").alias("from_class"),
        col("rise.name").alias("to_class"),
        least("fall.gib", "rise.gib").alias("moved_gib"),
    )
