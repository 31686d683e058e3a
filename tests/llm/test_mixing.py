"""Tests for source mixing: water-filling allocation and how closely sampling matches the targets."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from bytetally.llm.frames import document_key, word_count
from bytetally.llm.mixing import MixSettings, mix_documents, water_fill, with_mix
from bytetally.llm.queries import round_robin_weights, source_mix
from bytetally.llm.tables import DOCUMENTS
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    table,
    with_conflicting_columns,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("recipe", "targets"),
    [
        (MixSettings(budget_share=0.03), [10, 10, 10, 0, 0]),
        # Capping the first source raises the second from 333 to 485, which exceeds its own cap.
        (MixSettings(), [30, 450, 520, 0, 0]),
        (MixSettings(budget_share=9, max_epochs=1.5), [15, 225, 1_200, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, recipe, targets
):
    sources_df = table(
        spark,
        "source_size long, weight double",
        [(10, 1), (150, 1), (800, 1), (40, 0), (0, 5)],
    )
    assert [
        row.target for row in water_fill(sources_df, recipe).collect()
    ] == pytest.approx(targets)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sorted_sources = [
        "",
        "B",
        "a",
        "s10",
        "s2",
        "\N{FULLWIDTH TILDE}",
        "\N{PACKAGE}",
        None,
    ]
    weights_df = round_robin_weights(
        table(
            spark, "source string", [(source,) for source in sorted_sources[::-1] * 2]
        )
    )
    assert_same_rows(weights_df, zip(sorted_sources, [1.0, 2.0, 3.0] * 3))


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark):
    rng = Random(1)
    sources = (
        ["hot"] * 3_000
        + ["mid"] * 700
        + [None] * 900
        + ["tiny"] * 5
        + ["unweighted"] * 9
    )
    docs_df = table(
        spark,
        "doc_id long, source string, size long",
        [(*row, rng.randrange(400)) for row in enumerate(sources)],
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("hot", 1), ("mid", 2), (None, 2), ("tiny", 3), ("unweighted", float("nan"))],
    )

    def collect_mix(df, seed=42):
        return (
            with_mix(df, weights_df, col("size"), col("doc_id"), MixSettings(seed=seed))
            .orderBy("doc_id")
            .collect()
        )

    rows = collect_mix(docs_df)
    sampled_words = Counter()
    repeats_by_source = defaultdict(set)
    for row in rows:
        sampled_words[row.source, row.mix.target] += row.size * row.mix.repeats
        repeats_by_source[row.source].add(row.mix.repeats)
    assert all(abs(words - target) <= 3 for (_, target), words in sampled_words.items())
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert repeats_by_source == {
        "hot": {0, 1},
        "mid": {2, 3},
        None: {2, 3},
        "tiny": {3},
        "unweighted": {0},
    }
    assert collect_mix(docs_df.repartition(5)) == rows != collect_mix(docs_df, seed=7)


def test_upsamples_edge_case_rows_and_preserves_their_columns(spark):
    minority_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, None, None),
        (2, "", None),
    ]
    majority_rows = [(10 + i, "word " * 4, "plenty") for i in range(9)]
    rows = [*minority_rows, *majority_rows, (3, None, "wordless")]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [(None, 1), ("plenty", 1), ("plenty", 0.5), ("wordless", 1), ("absent", 1)],
    )
    row_counts = Counter(
        to_tuples(
            mix_documents(docs_df, weights_df, word_count("text"), document_key())
        )
    )

    assert {row[3:] for row in row_counts} == {CONFLICTING_COLUMNS}
    assert {
        row[0]: count for row, count in row_counts.items() if row[2] != "plenty"
    } == {1: 6, None: 3, 2: 3}
    assert [count for row, count in row_counts.items() if row[2] == "plenty"] == [1] * 7


def test_source_mix_on_sample_data_matches_corpus_size(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    doc_sizes = {
        row.doc_id: len(split_words(row.text))
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    }
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
    assert {row.doc_id: row.size for row in rows} == doc_sizes
    assert all(row.taken <= 3 * row.size for row in rows)
    assert all(
        words == pytest.approx(target, rel=0.05)
        for (_, target), words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(doc_sizes.values())
    )
