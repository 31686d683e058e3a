"""End-to-end pipeline test on a synthetic corpus with known bad records, plus empty-input tests for each query."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from bytetally.llm import queries
from bytetally.llm.tables import BENCHMARK, DOCUMENTS, LABELS, WEB_PAGES
from bytetally.sources.scratch import materialize
from tests.llm.corpus import prose, with_conflicting_columns, split_words
from tests.rows import append_input_rows


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_text = prose(rng, 30)
    clean = {doc_id: prose(rng, 300) for doc_id in [*range(120), None]}
    low_quality = {200: None, 201: "", 202: "spam " * 90}
    low_quality |= {
        doc_id: " | ".join(split_words(prose(rng, 80))) for doc_id in range(203, 207)
    }
    duplicates = {300: clean[0], 301: clean[1].replace(" ", "  ")}
    contaminated = {400: f"{prose(rng, 150)} {benchmark_text} {prose(rng, 150)}"}
    rows = [
        {"doc_id": doc_id, "text": text, "source": None if i % 12 == 5 else "web"}
        for i, (doc_id, text) in enumerate(
            (clean | low_quality | duplicates | contaminated).items()
        )
    ]
    append_input_rows(tmp_path, DOCUMENTS, [*rows, rows[2]])
    append_input_rows(tmp_path, BENCHMARK, [{"item_id": 1, "text": benchmark_text}])
    append_input_rows(
        tmp_path,
        LABELS,
        [
            {"doc_id": doc_id, "quality": int(doc_id in clean)}
            for doc_id in clean | low_quality
        ],
    )

    docs_df, id_counts_by_stage = (
        with_conflicting_columns(DOCUMENTS.read(spark, str(tmp_path))),
        [],
    )
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert id_counts_by_stage[:3] == [
        Counter([*clean, *duplicates, *contaminated, 2]),
        Counter([*clean, *contaminated]),
        Counter(list(clean)),
    ]
    # The ten documents with a null source are weighted at two thirds of the words, so they hit the three-epoch cap.
    assert Counter(id_counts_by_stage[3].values()) == {3: 10, 1: 91}
    assert id_counts_by_stage[4] == id_counts_by_stage[3] and docs_df.columns == [
        *input_columns,
        "shard",
        "slot",
    ]
    assert docs_df.select("doc_id", "shard").distinct().count() == len(
        id_counts_by_stage[4]
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.balanced_shards,
        queries.benchmark_contamination,
        queries.document_licenses,
        queries.page_main_texts,
        queries.quality_verdicts,
        queries.simhash_components,
        queries.source_mix,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for source in (BENCHMARK, DOCUMENTS, LABELS, WEB_PAGES):
        append_input_rows(tmp_path, source, [])
    assert query(spark, str(tmp_path)).collect() == []
