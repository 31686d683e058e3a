"""Connected components by iterative graph contraction, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from bytetally.sources.scratch import materialize


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node the leader with the lowest hash in this iteration among itself and its neighbours."""
    endpoints = array("a", "b")
    min_endpoint = least(
        *(
            struct(
                xxhash64(name, lit(iteration)).alias("rank"), col(name).alias("node")
            )
            for name in "ab"
        )
    )
    candidates = edges.select(
        explode(endpoints).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.node", "offer.rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_edges = (
        edges.join(leaders.toDF("a", "x"), "a")
        .join(leaders.toDF("b", "y"), "b")
        .filter("x != y")
    )
    return leader_edges.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``: long) to the ``leader`` of its component.

    Each iteration merges nodes into a neighbour until no edges remain. Using a new random order each time
    roughly halves even a path graph, so the number of iterations is logarithmic in its length. Each iteration
    is materialized, which truncates the lineage and lets adaptive query execution (AQE) split joins that are
    skewed by high-degree nodes.
    """
    leader_mappings = []
    while not (edges := materialize(edges)).isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, len(leader_mappings)))
        )
        edges = _contract_edges(edges, leader_mappings[-1])

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    )
    for mapping in reversed(leader_mappings):
        resolved = mapping.join(components.toDF("leader", "last"), "leader", "left")
        components = resolved.select("node", coalesce("last", "leader").alias("leader"))
    return components
