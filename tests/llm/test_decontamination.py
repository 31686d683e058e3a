"""Tests for benchmark decontamination against a reference dynamic-programming edit distance.

The benchmark items and their perturbed copies are synthetic.
"""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bytetally.llm.cgk import MatchSettings, CgkLshIndex, substring_edit_distance
from bytetally.llm.decontamination import drop_contaminated, find_contamination
from bytetally.llm.queries import benchmark_contamination
from bytetally.llm.tables import BENCHMARK, DOCUMENTS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.physical import get_physical_plan


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def reference_edit_distance(item, text) -> int:
    row = [0] * (len(text) + 1)
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["wrong"], ["extra", words[position]]]
        )
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_exact_copy_of_any_length_is_lsh_candidate():
    symbols = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    bounds = np.cumsum(range(150))
    items, windows, offsets = CgkLshIndex(
        np.split(symbols, bounds)[1:-1], MatchSettings()
    ).candidates(symbols)
    assert set(zip(items.tolist(), (windows - offsets).tolist())) >= set(
        enumerate(bounds[:-1].tolist())
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="recall stays"):
        CgkLshIndex(
            [np.random.default_rng(1).integers(-(2**63), 2**63, 7)],
            MatchSettings(sampled_symbols=14),
        )


def test_meets_target_recall_at_edit_limit_without_false_positives(spark):
    rng, match_settings = Random(2), MatchSettings()
    items = [
        reference_tokenize(prose(rng, size))
        for size in (8, 14, 20, 27, 40, 60, 100, 150)
    ]
    docs, expected = [], {}
    for doc_id in range(480):
        item = items[doc_id % len(items)]
        max_edits = match_settings.max_edits(len(item))
        edited_item = apply_random_edits(rng, item, max_edits + (doc_id >= 400) * 2)
        docs.append(
            (
                doc_id,
                f"{prose(rng, doc_id % 7)} {' '.join(edited_item)} {prose(rng, doc_id % 5)}",
            )
        )
        if (
            edits := reference_edit_distance(item, reference_tokenize(docs[-1][1]))
        ) <= max_edits:
            expected[doc_id] = ([doc_id % len(items)], [edits])

    benchmark_df = table(spark, BENCHMARK.schema, enumerate(map(" ".join, items)))
    flagged_rows = (
        find_contamination(table(spark, DOCS_SCHEMA, docs), benchmark_df)
        .filter("contaminated")
        .collect()
    )
    assert all(
        expected.get(row.doc_id) == (row.item_ids, row.edits) for row in flagged_rows
    )
    assert 400 <= len(expected) < 480 and len(
        flagged_rows
    ) >= match_settings.target_recall * len(expected)


def test_finds_long_item_with_every_tenth_word_substituted(spark):
    item = reference_tokenize(prose(Random(4), 3_000))
    edited_text = " ".join(
        "wrong" if position % 10 == 5 else word for position, word in enumerate(item)
    )
    docs_df = table(spark, DOCS_SCHEMA, [(1, edited_text), (2, " ".join(item[:2_000]))])
    result_df = find_contamination(
        docs_df, table(spark, BENCHMARK.schema, [(9, " ".join(item))])
    )
    assert_same_rows(result_df, [(1, True, [9], [300]), (2, False, [], [])])


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_edge_case_results_are_independent_of_block_size(spark, block_bytes):
    rng = Random(3)
    first = prose(rng, 30)
    second = "Straße über Köln: wie weit, wie lang?"
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "天地玄黄宇宙洪荒"),
        (None, "zz yy xx"),
    ]
    cases = [(doc_id, text, ()) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (10, f"{prose(rng, 400_000)} {first}", (1,)),
        (11, f"“{second.upper()}”—{first.replace(' ', '\n')}", (1, 2)),
        (11, first[: len(first) // 2], ()),
        (12, first[len(first) // 2 :], ()),
        (None, "昔、天地玄黄，宇宙洪荒。", (6,)),
        *[(13, "zz yy xx", (None,))] * 2,
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [case[:2] for case in cases])
    )
    result_df = find_contamination(
        docs_df, table(spark, BENCHMARK.schema, items), block_bytes=block_bytes
    )
    assert sorted(
        map(
            repr,
            result_df.toArrow()
            .select(["doc_id", "contaminated", "item_ids"])
            .to_pylist(),
        )
    ) == sorted(
        repr(
            {
                "doc_id": doc_id,
                "contaminated": bool(item_ids),
                "item_ids": list(item_ids),
            }
        )
        for doc_id, _, item_ids in cases
    )


@pytest.mark.parametrize("items", [[(1, "what is six times seven")], [(1, "...")], []])
def test_drops_only_contaminated_rows(spark, items):
    clean = [(1, "what is it"), (1, "what is it"), (None, None)]
    contaminated = [(1, "What is six times seven?")]
    filtered_df = drop_contaminated(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, clean + contaminated)),
        table(spark, BENCHMARK.schema, items),
    )
    expected = clean if items and items[0][1] != "..." else clean + contaminated
    assert_same_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_filter_avoids_shuffle_and_processes_one_block_at_a_time(spark, block_bytes):
    rng = Random(5)
    items = [prose(rng, 30) for _ in range(3)]
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, prose(rng, 200))]
    contaminated = [
        (doc_id, f"{prose(rng, 40)} {item}") for doc_id, item in enumerate(items)
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, contaminated + clean + contaminated)
    )
    filtered_df = drop_contaminated(
        docs_df,
        table(spark, BENCHMARK.schema, enumerate(items)),
        block_bytes=block_bytes,
    )
    assert re.findall(
        "Exchange|Join|ArrowEvalPython", get_physical_plan(filtered_df)
    ) == ["ArrowEvalPython"]
    assert_same_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in clean])


def test_sample_contamination_matches_exact_substring_search(spark, sample_dir):
    def collect_normalized(df) -> dict[int, str]:
        return {
            row[0]: f" {' '.join(reference_tokenize(row.text))} "
            for row in df.collect()
        }

    docs = collect_normalized(DOCUMENTS.read(spark, sample_dir))
    items = collect_normalized(BENCHMARK.read(spark, sample_dir))
    expected = {
        doc_id: sorted(item_id for item_id in items if items[item_id] in text)
        for doc_id, text in docs.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in benchmark_contamination(spark, sample_dir).collect()
    } == expected
