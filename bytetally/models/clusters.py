"""Cluster buckets by the shape of their growth curve, independent of absolute size."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    floor,
    lit,
    sqrt,
    when,
)

from bytetally.operators.skew import broadcast_if_small, inline_or_materialize
from bytetally.operators.usage import bucket_sizes, filter_by_date_range
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN
from bytetally.sources.scratch import materialize


class ClusteringResult(NamedTuple):
    """Each bucket's cluster and distance to its centroid, and each cluster's centroid and member count."""

    members: DataFrame
    centres: DataFrame


def growth_profiles(snapshots: DataFrame, start_date: date, weeks: int) -> DataFrame:
    """Return the ``profile`` of each bucket observed in every week: its weekly mean sizes divided by their mean."""
    sizes = bucket_sizes(
        filter_by_date_range(
            snapshots, start_date, start_date + timedelta(weeks=weeks, days=-1)
        )
    )
    week = floor(datediff(DAY_COLUMN, lit(start_date)) / 7).alias("week")
    weekly_sizes = sizes.groupBy(*BUCKET_KEY, week).agg(
        avg("size_gib").alias("size_gib")
    )
    size = col("size_gib")
    profile = array(
        *(
            F.max(when(col("week") == week_index, size)) / avg(size)
            for week_index in range(weeks)
        )
    )
    has_valid_profile = (count("*") == weeks) & (avg(size) > 0)
    return (
        weekly_sizes.groupBy(*BUCKET_KEY)
        .agg(when(has_valid_profile, profile).alias("profile"))
        .dropna()
    )


def cluster_growth(
    snapshots: DataFrame,
    start_date: date,
    weeks: int = 16,
    num_clusters: int = 6,
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means on the growth profiles for the ``weeks`` weeks beginning at ``start_date``."""
    profiles = materialize(growth_profiles(snapshots, start_date, weeks))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        # The default solver fails when initialization finds fewer distinct profiles than there are clusters.
        kmeans = KMeans(
            predictionCol="cluster_id",
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=1e-3,
            solver="row",
        )
        assignments = kmeans.fit(features).transform(features)

    centroid = array(*(avg(col("profile")[week]) for week in range(weeks))).alias(
        "centre"
    )
    centroids = inline_or_materialize(
        assignments.groupBy("cluster_id").agg(centroid, count("*").alias("members"))
    )
    distance = sqrt(
        sum((col("profile")[week] - col("centre")[week]) ** 2 for week in range(weeks))
    )
    members = assignments.join(broadcast_if_small(centroids), "cluster_id")
    return ClusteringResult(
        members.select(*BUCKET_KEY, "cluster_id", distance.alias("distance")), centroids
    )
