"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks (Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks and match on the others. One table
is built for each combination of ``k`` blocks, and a self-join on the remaining bits finds every near-duplicate
pair. Fingerprints are deduplicated first. An oversized bucket is split recursively in the same way on the bits
not yet compared, so no pair is missed and task size does not grow with the size of a duplicate group.
"""

import json
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    forall,
    from_json,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from bytetally.llm.components import connected_components
from bytetally.llm.frames import (
    document_key,
    join_lookup_table,
    filter_by_keys,
    scalar_arrow_udf,
    unique_column_name,
)
from bytetally.sources.scratch import materialize

FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate detection settings. ``spare_blocks`` and ``max_bucket`` affect performance, never results.

    A fingerprint is split into ``max_distance + spare_blocks`` blocks. The defaults give ten tables with
    keys of about 38 bits, on which unrelated documents rarely collide even among tens of billions.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    spare_blocks: int = 3
    max_bucket: int = 512

    def __post_init__(self):
        if (
            min(self.shingle_words, self.spare_blocks) < 1
            or not 1 <= 2**self.max_distance <= self.max_bucket
        ):
            raise ValueError(
                "need a word per shingle, a spare block, and buckets of 2 ** max_distance or more"
            )


def _compute_fingerprint(text: bytes | None, shingle_words: int, seed: int) -> int:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        ).sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def fingerprint(text_col: str, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Return the SimHash as a long: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle, and one without words gives 0.
    """
    fingerprint_fn = partial(
        _compute_fingerprint, shingle_words=settings.shingle_words, seed=settings.seed
    )
    return scalar_arrow_udf(fingerprint_fn, "long")(col(text_col).cast("binary"))


def _bit_mask(bits: tuple[int, ...]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


@dataclass(frozen=True)
class _Table:
    """A hash table that buckets fingerprints on all bits except the ``free`` ones.

    A pair may collide in several tables. To avoid duplicates, only the first of them emits it: the table
    for which the pair differs in every ``owned`` block.
    """

    free: tuple[int, ...] = tuple(range(FINGERPRINT_BITS))
    owned: tuple[int, ...] = ()

    def split(self, settings: SimHashSettings) -> list["_Table"]:
        """Return child tables with fewer free bits that partition this table's near-duplicate pairs."""
        num_blocks = min(settings.max_distance + settings.spare_blocks, len(self.free))
        blocks = [self.free[start::num_blocks] for start in range(num_blocks)]
        return [
            _Table(
                tuple(bit for block in free_blocks for bit in blocks[block]),
                self.owned
                + tuple(
                    _bit_mask(blocks[block])
                    for index, block in enumerate(free_blocks)
                    if block != index
                ),
            )
            for free_blocks in combinations(range(num_blocks), settings.max_distance)
        ]


def _value_for_table(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")[col("table")]


def _verified_pairs(
    candidates: DataFrame, tables: list[_Table], max_distance: int
) -> DataFrame:
    left, right = (
        candidates.select("table", "bucket", col("fingerprint").alias(side))
        for side in "ab"
    )
    differing_bits = col("a").bitwiseXOR(col("b"))
    owned_masks = _value_for_table([table.owned for table in tables], "array<long>")
    is_near_duplicate = (col("a") < col("b")) & (
        bit_count(differing_bits) <= max_distance
    )
    is_owned_by_table = forall(
        owned_masks, lambda mask: differing_bits.bitwiseAND(mask) != 0
    )
    return (
        left.join(right, ["table", "bucket"])
        .filter(is_near_duplicate & is_owned_by_table)
        .select("a", "b")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each pair ``a < b`` within ``max_distance`` bits exactly once, given distinct ``fingerprint`` values."""
    pair_dfs = []
    pending, tables_to_split = fingerprints.select(
        "fingerprint", lit(0).alias("table")
    ), {0: _Table()}
    while tables_to_split:
        tables, children = [], [[] for _ in range(max(tables_to_split) + 1)]
        for parent_id, parent in sorted(tables_to_split.items()):
            for child in parent.split(settings):
                children[parent_id].append(
                    {"table": len(tables), "compared": ~_bit_mask(child.free)}
                )
                tables.append(child)
        child_tables = _value_for_table(
            children, "array<struct<table int, compared long>>"
        )
        entries = pending.select("fingerprint", inline(child_tables))
        entries = entries.select(
            "fingerprint", "table", expr("fingerprint & compared").alias("bucket")
        )

        bucket_sizes = entries.groupBy("table", "bucket").count().filter("count > 1")
        candidates = materialize(
            join_lookup_table(entries, bucket_sizes, ["table", "bucket"], "inner")
        )
        is_small_bucket = col("count") <= settings.max_bucket
        pair_dfs.append(
            _verified_pairs(
                candidates.filter(is_small_bucket), tables, settings.max_distance
            )
        )
        pending = candidates.filter(~is_small_bucket)
        tables_to_split = {
            row.table: tables[row.table]
            for row in pending.select("table").distinct().collect()
        }
    return reduce(DataFrame.union, pair_dfs)


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, fingerprint and ``group``, the representative fingerprint of its connected component."""
    key = document_key(id_col, text_col)
    fingerprints = materialize(
        docs.select(
            key.alias("key"), fingerprint(text_col, settings).alias("fingerprint")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(
            materialize(fingerprints.select("fingerprint").distinct()), settings
        )
    )
    joined = join_lookup_table(
        fingerprints, components.toDF("fingerprint", "leader"), "fingerprint"
    )
    return joined.select(
        "key", "fingerprint", coalesce("leader", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not truncated.
    ``component_id`` is null only if every id in the component is null. Rows with a duplicate id are each
    grouped by their own text. Other columns are ignored. Empty input returns no rows.
    """
    grouped = materialize(
        _assign_duplicate_groups(docs, settings, id_col, text_col).select(
            "key.id", "fingerprint", "group"
        )
    )
    component_ids = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    return join_lookup_table(grouped, component_ids, "group").select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties on id and text are broken by the other columns.
    """
    grouped = materialize(
        _assign_duplicate_groups(docs, settings, id_col, text_col).select(
            "key", "group"
        )
    )
    min_key = F.min(struct(isnull("key.id"), "key"))["key"]
    representatives = (
        grouped.groupBy("group")
        .agg(min_key.alias("key"))
        .select("key", lit(True).alias("stays"))
    )
    by_key = grouped.unionByName(representatives, allowMissingColumns=True).groupBy(
        "key"
    )
    key_counts = by_key.agg(
        count("group").alias("rows"), count("stays").alias("wanted")
    )
    duplicate_keys = materialize(key_counts.filter("rows > wanted"))

    # Ranking is only needed when a representative key has several rows, to keep one of them.
    key = document_key(id_col, text_col)
    rank_col = unique_column_name(docs, "place")
    tied_rows = filter_by_keys(
        docs, key, duplicate_keys.filter("wanted > 0"), "left_semi"
    )
    hashed = tied_rows.withColumn(rank_col, xxhash64(struct("*").cast("string")))
    ranked = hashed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(rank_col))
    )
    return filter_by_keys(docs, key, duplicate_keys, "left_anti").union(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )
