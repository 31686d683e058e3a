"""Detect data moves between buckets and trace their lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from bytetally.operators.skew import materialize_for_join
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN
from bytetally.sources.scratch import materialize


def detect_bucket_moves(sizes: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Find ``(source, target)`` pairs where one bucket ends and another starts soon after at exactly the same size.

    Only one-to-one matches are kept. Candidates are counted per join key (size and start day), so
    thousands of buckets of the same size produce thousands of rows rather than millions of pairs.
    """
    lifespans = sizes.groupBy(*BUCKET_KEY).agg(
        F.min(DAY_COLUMN).alias("first_day"),
        F.max(DAY_COLUMN).alias("last_day"),
        min_by("size_gib", DAY_COLUMN).alias("first_size"),
        max_by("size_gib", DAY_COLUMN).alias("last_size"),
    )
    lifespans = materialize(
        lifespans.withColumn("bucket", struct(*BUCKET_KEY)).drop(*BUCKET_KEY)
    )
    source_candidates = (
        lifespans.filter(col("last_size") > 0)
        .withColumn(
            "day",
            explode(
                array(*(date_add("last_day", gap) for gap in range(max_gap_days + 1)))
            ),
        )
        .filter(col("day") > col("first_day"))
        .select(col("last_size").alias("size"), "day", col("bucket").alias("source"))
    )
    target_candidates = lifespans.filter(col("first_size") > 0).select(
        col("first_size").alias("size"),
        col("first_day").alias("day"),
        col("bucket").alias("target"),
    )
    candidate_counts = (
        source_candidates.unionByName(target_candidates, allowMissingColumns=True)
        .groupBy("size", "day")
        .agg(
            count("source").alias("sources"),
            count("target").alias("targets"),
            F.max("target").alias("target"),
        )
        .filter((col("sources") > 0) & (col("targets") > 0))
    )
    is_one_to_one = (F.sum("targets") == 1) & (F.sum("sources") == 1)
    matches_by_source = source_candidates.join(
        materialize_for_join(candidate_counts), ["size", "day"]
    ).groupBy("source")
    return matches_by_source.agg(
        when(is_one_to_one, F.max("target")).alias("target")
    ).dropna()


def resolve_move_chains(edges: DataFrame) -> DataFrame:
    """Return each linked bucket with its chain's origin bucket, its hop count from the origin and the chain length.

    Uses pointer jumping: each iteration points a bucket at its ancestor's ancestor, so a chain of n buckets
    takes O(log n) iterations.
    """
    ancestors = materialize(
        edges.select(
            col("target").alias("bucket"),
            col("source").alias("origin"),
            lit(1).alias("hops"),
        )
    )
    max_hops = 1
    while not ancestors.filter(col("hops") == max_hops).isEmpty():
        ancestor_lookup = ancestors.toDF("origin", "further_origin", "further_hops")
        next_ancestors = ancestors.join(ancestor_lookup, "origin", "left").select(
            "bucket",
            coalesce("further_origin", "origin").alias("origin"),
            (col("hops") + coalesce("further_hops", lit(0))).alias("hops"),
        )
        ancestors = materialize(next_ancestors)
        max_hops = 2 * max_hops

    origins = ancestors.filter(col("hops") == 1).withColumns(
        {"bucket": col("origin"), "hops": lit(0)}
    )
    # Start days strictly increase along a chain, so each window partition is bounded by the number of days.
    chain_length = F.max("hops").over(Window.partitionBy("origin")) + 1
    return ancestors.unionByName(origins).select(
        "bucket.*",
        col("origin.gcp_project").alias("origin_project"),
        col("origin.bucket_name").alias("origin_bucket"),
        "hops",
        chain_length.alias("chain_length"),
    )
