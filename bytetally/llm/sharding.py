"""Pack indivisible groups into shards of near-equal byte size using Karmarkar-Karp differencing.

Each task partitions a bounded number of groups. Larger inputs are hashed into blocks of similarly sized groups,
each block is partitioned into one part per shard, and those parts become the groups of the next level. An
oversized group remains its own part up to the top level, where all other parts can still be balanced against it.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from bytetally.llm.frames import (
    join_lookup_table,
    filter_by_keys,
    unique_column_name,
    with_offsets,
)
from bytetally.sources.scratch import materialize

# Below this value, a recursion level is not guaranteed to produce fewer parts than it had groups.
MIN_GROUPS_PER_SHARD = 256


def partition_by_differencing(sizes: Sequence[int], num_parts: int) -> list[int]:
    """Return the part index of each size using the largest differencing method. Part 0 is the heaviest.

    Each size starts as its own partition. The two partitions with the largest spread are merged, pairing
    the heaviest part of one with the lightest of the other, until one remains. A partition is a list of
    (load, representative member) tuples in descending order of load, with empty parts omitted.
    """
    heap = [(-size, member, [(size, member)]) for member, size in enumerate(sizes)]
    heapq.heapify(heap)
    unions = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # The heaviest parts of each partition pair with the other's empty parts, so they are unchanged.
        merged = first[: num_parts - len(second)] + second[: num_parts - len(first)]
        for (load, member), (other_load, other_member) in zip(
            first[num_parts - len(second) :], reversed(second)
        ):
            merged.append((load + other_load, member))
            unions.append((member, other_member))
        merged.sort(reverse=True)
        min_load = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_load - merged[0][0], tiebreaker, merged))

    assignments = [0] * len(sizes)
    for part, (_, member) in enumerate(heap[0][2] if heap else ()):
        assignments[member] = part
    for member, other_member in reversed(unions):
        assignments[other_member] = assignments[member]
    return assignments


def _partition_blocks(groups: DataFrame, block: Column, num_shards: int) -> DataFrame:
    """Add each group's ``part``, unique across blocks, and ``first_slot``, its row offset within that part."""

    def partition_block(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("group")
        first_part = groups["block"][0].as_py() * num_shards
        next_slot, parts, slots = [0] * num_shards, [], []
        for part, row_count in zip(
            partition_by_differencing(groups["bytes"].to_pylist(), num_shards),
            groups["rows"].to_pylist(),
        ):
            parts.append(first_part + part)
            slots.append(next_slot[part])
            next_slot[part] += row_count
        return (
            groups.drop_columns("block")
            .append_column("part", [parts])
            .append_column("first_slot", [slots])
        )

    blocks = groups.withColumn("block", block).groupBy("block")
    return materialize(
        blocks.applyInArrow(
            partition_block,
            "group long, bytes long, rows long, part long, first_slot long",
        )
    )


def _totals(df: DataFrame, group_col: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("bytes", "rows"))
    return materialize(df.groupBy(col(group_col).alias("group")).agg(*sums))


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_shard: int
) -> DataFrame:
    """Return the ``shard`` and ``first_slot`` of each ``group``, given its ``bytes`` and ``rows``."""
    bit_length = length(F.bin("bytes"))
    size_classes = sorted(
        groups.groupBy(bit_length).agg(count("*"), F.sum("bytes")).collect()
    )
    num_groups = sum(row[1] for row in size_classes)
    total_bytes = sum(row[2] for row in size_classes)
    groups_per_task = num_shards * groups_per_shard
    if num_groups <= groups_per_task:
        assigned = _partition_blocks(groups, lit(0), num_shards)
        return assigned.select(
            "group", col("part").cast("int").alias("shard"), "first_slot"
        )

    # Cap each block at this fraction of the groups and of the bytes, to keep parts small relative to a shard.
    max_fraction = min(groups_per_task / num_groups, 4 / groups_per_shard)
    block, num_blocks = lit(None), 0
    for size_class, class_count, class_bytes in size_classes:
        class_blocks = math.ceil(
            max(class_count / num_groups, class_bytes / max(total_bytes, 1))
            / max_fraction
        )
        block = when(
            bit_length == size_class,
            num_blocks + pmod(xxhash64("group"), lit(class_blocks)),
        ).otherwise(block)
        num_blocks += class_blocks
    group_parts = _partition_blocks(groups, block, num_shards)
    part_shards = _assign_groups_to_shards(
        _totals(group_parts, "part"), num_shards, groups_per_shard
    ).toDF("part", "shard", "part_slot")
    return group_parts.join(part_shards, "part").select(
        "group", "shard", expr("part_slot + first_slot").alias("first_slot")
    )


def _chunk_skewed_keys(
    df: DataFrame, chunk_col: str, key: Column, skewed_keys: DataFrame, max_rows: int
) -> DataFrame:
    """Add a salt column that splits the rows of each key in ``skewed_keys`` into chunks, and is 0 for other rows.

    Identical rows cannot be distinguished by content, so they are numbered in arrival order. Materializing
    the chunks keeps them stable across later passes and task retries.
    """
    chunk_id = expr(f"monotonically_increasing_id() DIV {max_rows}")
    chunked = materialize(
        filter_by_keys(df, key, skewed_keys, "left_semi").withColumn(
            chunk_col, chunk_id
        )
    )
    return (
        filter_by_keys(df, key, skewed_keys, "left_anti")
        .withColumn(chunk_col, lit(0).cast("long"))
        .union(chunked)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    order: Column,
    groups_per_shard: int = 1024,
    ties_per_task: int = 10_000,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, numbered contiguously from 0.

    Rows with the same ``group`` get consecutive slots in one shard, sorted by ``order``; a group larger than
    the average shard gets a dedicated shard. Each task partitions at most about ``num_shards * groups_per_shard``
    groups. Rows that tie on group and order are assigned slots in arrival order, in chunks of ``ties_per_task``.
    The result is otherwise independent of the input partitioning.

    Null is a valid group and sorts first in the order. A null or negative size counts as 0. Duplicate rows
    each get a slot. Existing ``shard`` and ``slot`` columns are replaced, and all others pass through.
    With fewer groups than shards, the trailing shards are empty. Empty input returns no rows.
    """
    if min(num_shards, ties_per_task) < 1 or groups_per_shard < MIN_GROUPS_PER_SHARD:
        raise ValueError(
            f"need at least 1 shard, 1 tie per task and {MIN_GROUPS_PER_SHARD} groups per shard"
        )
    # Hash collisions are harmless: the colliding groups are just assigned to the same shard.
    member_key = struct(xxhash64(group).alias("group"), order.alias("order"))
    row_sizes = df.select(
        member_key.alias("member"), greatest(size.cast("long"), lit(0)).alias("bytes")
    )
    member_totals = row_sizes.groupBy("member").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("rows")
    )
    members = materialize(member_totals.select("member.*", "bytes", "rows"))

    skewed_keys = members.filter(col("rows") > ties_per_task).select(
        struct("group", "order").alias("key")
    )
    if not skewed_keys.isEmpty():
        chunk_col = unique_column_name(df, "chunk")
        chunked = _chunk_skewed_keys(
            df, chunk_col, member_key, skewed_keys, ties_per_task
        )
        salted_order = struct(order.alias("order"), chunk_col)
        return assign_shards(
            chunked,
            num_shards,
            size,
            group,
            salted_order,
            groups_per_shard,
            ties_per_task,
        ).drop(chunk_col)

    group_shards = _assign_groups_to_shards(
        _totals(members, "group"), num_shards, groups_per_shard
    )
    member_shards = join_lookup_table(
        with_offsets(members, ["group"], ["order"], col("rows")), group_shards, "group"
    )

    key_col = unique_column_name(df, "member")
    position_col = unique_column_name(df, "place")
    position = struct("shard", expr("first_slot + offset").alias("slot"))
    positions = member_shards.select(
        struct("group", "order").alias(key_col), position.alias(position_col)
    )
    joined = df.withColumn(key_col, member_key).join(positions, key_col)
    tie_offset = row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    return joined.withColumns(
        {
            "shard": col(position_col)["shard"],
            "slot": col(position_col)["slot"] + tie_offset,
        }
    ).drop(key_col, position_col)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with file names sorting in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
