"""Tests for Karmarkar-Karp differencing against a reference implementation, and for shard assignment."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from bytetally.llm.queries import SHARDS, balanced_shards
from bytetally.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from bytetally.llm.tables import DOCUMENTS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    table,
    with_conflicting_columns,
)
from tests.physical import settings


def compute_shard_loads(sizes, assignments, num_shards) -> list[int]:
    return [
        sum(
            size
            for size, assigned_shard in zip(sizes, assignments)
            if assigned_shard == shard
        )
        for shard in range(num_shards)
    ]


def reference_shard_loads(sizes, num_shards) -> list[int]:
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[0] - loads[-1])
        partitions.append(
            sorted(
                map(sum, zip(partitions.pop(), partitions.pop()[::-1])), reverse=True
            )
        )
    return partitions[0]


def validate_and_get_shard_loads(rows, group_key) -> list[int]:
    """Assert that slots are contiguous and no group spans shards, then return the sorted shard sizes."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[group_key(row)].add(row.shard)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(loads.values())


def test_differencing_beats_greedy_partitioning_on_classic_example():
    assert compute_shard_loads(
        [8, 7, 6, 5, 4], partition_by_differencing([8, 7, 6, 5, 4], 2), 2
    ) == [16, 14]
    assert partition_by_differencing([], 3) == []


@pytest.mark.parametrize("count", [1, 2, 5, 40])
@pytest.mark.parametrize("items", [1, 4, 41, 300])
def test_differencing_matches_reference(count, items):
    sizes = Random(items).sample(range(10**15), items)
    assert compute_shard_loads(
        sizes, partition_by_differencing(sizes, count), count
    ) == reference_shard_loads(sizes, count)


@pytest.mark.parametrize("copies", [2_000, 10_000])
def test_multilevel_assignment_balances_shards_with_skewed_group(spark, copies):
    group_col = greatest("id", lit(copies))
    df = spark.range(30_000).select(
        "id",
        group_col.alias("text"),
        (100 + pmod(F.hash(group_col), lit(60))).alias("size"),
    )
    assigned_rows = assign_shards(
        df, 6, col("size"), col("text"), col("id"), groups_per_shard=256
    ).collect()
    loads = validate_and_get_shard_loads(assigned_rows, lambda row: row.text)
    skewed_group_size = sum(row.size for row in assigned_rows if row.text == copies)
    balanced_loads = [load for load in loads if load != skewed_group_size]
    assert len(assigned_rows) == 30_000 and len(balanced_loads) == (
        6 if skewed_group_size < sum(loads) / 6 else 5
    )
    assert balanced_loads[-1] - balanced_loads[0] < balanced_loads[0] / 50


def test_slot_numbering_for_heavily_duplicated_row_is_spread_across_tasks(spark):
    doc_id = when(col("id") % 2 == 0, col("id"))
    df = spark.range(16_000).select(
        doc_id.alias("doc_id"), doc_id.alias("text"), lit(20).alias("size")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(
            df, 5, col("size"), col("text"), col("doc_id"), ties_per_task=50
        )
        assigned_rows = assigned_df.withColumn("task", spark_partition_id()).collect()
    assert validate_and_get_shard_loads(assigned_rows, lambda row: row.text) == [
        40_000
    ] * 4 + [160_000]
    assert max(Counter(row.task for row in assigned_rows).values()) < 4_000


@pytest.mark.parametrize("ties_per_task", [1, 100])
def test_edge_case_rows_get_unique_slots_and_are_written_in_order(
    spark, tmp_path, ties_per_task
):
    rows = [
        (2, "aaaa"),
        (1, "aaaa"),
        (1, "aaaa"),
        (None, "aaaa"),
        (3, "x" * 2_000_000),
        (4, None),
        (5, None),
        (6, "b"),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows)).withColumn(
        "shard", lit("old")
    )
    assigned_df = assign_shards(
        docs_df,
        5,
        length("text"),
        col("text"),
        col("doc_id"),
        ties_per_task=ties_per_task,
    )
    expected_assignments = [
        (1, 3),
        (1, 1),
        (1, 2),
        (1, 0),
        (0, 0),
        (3, 0),
        (3, 1),
        (2, 0),
    ]
    assert_same_rows(
        assigned_df,
        [
            (*row, *CONFLICTING_COLUMNS, *assignment)
            for row, assignment in zip(rows, expected_assignments)
        ],
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == [None, 1, 1, 2]


def test_sample_data_shards_are_balanced_and_colocate_identical_texts(
    spark, sample_dir
):
    texts = {
        row.doc_id: row.text.encode()
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    }
    rows = balanced_shards(spark, sample_dir).collect()
    loads = validate_and_get_shard_loads(rows, lambda row: texts[row.doc_id])
    max_group_size = max(
        count * (len(text) + 16) for text, count in Counter(texts.values()).items()
    )
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    }
    assert len(loads) == SHARDS and loads[-1] <= max(1.005 * loads[0], max_group_size)
