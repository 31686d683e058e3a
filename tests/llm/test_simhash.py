"""Tests for SimHash fingerprints, near-duplicate pairs and connected components against brute-force results."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest
from xxhash import xxh64

from bytetally.llm.components import connected_components
from bytetally.llm.queries import simhash_components
from bytetally.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from bytetally.llm.tables import DOCUMENTS
from bytetally.operators import skew
from tests import physical
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def brute_force_deduplicate(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and labels[i] != labels[
            j
        ]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in set(labels)
    }
    return [
        (row[0], bits, min(ids_by_label[label], default=None))
        for row, bits, label in zip(rows, fingerprints, labels)
    ]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = Random(1)
    base_text = prose(rng, 3_000)
    other_text = prose(rng, 50)
    near_duplicates = [
        base_text,
        base_text.upper(),
        *(f"{base_text} {prose(rng, 12)}" for _ in range(12)),
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "é É", "É é", *near_duplicates, prose(rng, 70_000)],
            start=-3,
        )
    )
    return [
        *rows,
        rows[0],
        (50, other_text),
        (50, other_text),
        (None, other_text),
        (50, "same id"),
        (None, "only a null id"),
    ]


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, odd_rows):
    expected = [
        (doc_id, signed(bits), component)
        for doc_id, bits, component in brute_force_deduplicate(odd_rows)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 1
    assert_same_rows(
        near_duplicate_groups(
            with_conflicting_columns(table(spark, DOCS_SCHEMA, odd_rows))
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, monkeypatch, odd_rows, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected_rows = {
        row
        for row, (doc_id, _, component) in zip(
            odd_rows, brute_force_deduplicate(odd_rows)
        )
        if doc_id == component
    }
    with physical.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes)}
    ):
        deduplicated_df = drop_near_duplicates(
            with_conflicting_columns(table(spark, DOCS_SCHEMA, odd_rows))
        )
        assert_same_rows(
            deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows]
        )


def test_components_match_brute_force_on_sample_data(spark, sample_dir):
    rows = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in brute_force_deduplicate(rows)
    ]
    assert_same_rows(simhash_components(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(max_bucket=12),
        SimHashSettings(max_distance=3, spare_blocks=2),
        SimHashSettings(max_distance=0),
    ],
)
def test_finds_each_near_duplicate_pair_once_even_in_skewed_buckets(spark, settings):
    rng = Random(2)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [
        rng.sample(positions, rng.randint(0, 4))
        for positions in (range(64), range(3, 64, 5))
        for _ in range(200)
    ]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in positions) for positions in bit_flips
    }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= settings.max_distance
    ]
    pairs_df = find_near_duplicate_pairs(
        table(spark, "fingerprint long", [(signed(bits),) for bits in fingerprints]),
        settings,
    )
    assert sorted(to_tuples(pairs_df)) == sorted(
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [*pairwise(range(60)), *((1_000, leaf) for leaf in range(1_001, 1_200))]
    nodes_by_component = {}
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(60)),
        list(range(1_000, 1_200)),
    ]
