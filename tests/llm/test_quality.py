"""Tests for quality metrics, the isolation forest and threshold calibration. The low-quality texts are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from bytetally.llm.isolation_forest import IsolationForest, expected_path_length
from bytetally.llm.quality import (
    QualityRules,
    calibrate_threshold,
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
)
from bytetally.llm.queries import quality_verdicts
from bytetally.llm.tables import DOCUMENTS, LABELS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.physical import get_physical_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text) -> tuple:
    words, trigram_starts = split_words(text), {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    n_repeat_words = len(
        {
            pos + offset
            for starts in trigram_starts.values()
            if len(starts) > 1
            for pos in starts
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    distinct_words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words[:50],
        distinct_words[:45] + distinct_words[:15],
        distinct_words[:44] + distinct_words[:15],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \na\r\na",
        "x x x x",
        "#*$%&|<>@",
        *map(" ".join, boundary_cases),
        prose(Random(1), 70_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another text"), (None, "no id")]
    results = evaluate_quality(
        table(spark, DOCS_SCHEMA, rows),
        table(spark, LABELS.schema, [(None, 1, 0), (3, None, 0)]),
    ).toArrow()

    assert_same_rows(
        results.select(BASE_COLUMNS), [reference_quality_metrics(*row) for row in rows]
    )
    assert [
        reference_quality_metrics(0, " ".join(words))[-1] for words in boundary_cases
    ] == [True, False, False, True]
    assert not any(row["kept"] and row["base_failed"] for row in results.to_pylist())
    assert set(results["threshold"].to_pylist()) == {QualityRules().default_threshold}


def test_metrics_match_reference_on_sample_data(spark, sample_dir):
    expected = [
        reference_quality_metrics(row.doc_id, row.text)
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    ]
    assert_same_rows(
        quality_verdicts(spark, sample_dir).select(*BASE_COLUMNS), expected
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = LABELS.read(spark, sample_dir)
    is_held_out = F.hash("doc_id") % 2 == 0
    predictions_df = evaluate_quality(
        DOCUMENTS.read(spark, sample_dir), labels_df.filter(~is_held_out)
    ).filter("NOT base_failed")
    pass_rate_df = (
        predictions_df.join(labels_df.filter(is_held_out), "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rate_by_label = dict(pass_rate_df.collect())
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.1


def test_drops_heavily_duplicated_low_quality_documents_and_preserves_columns(spark):
    rng = Random(2)
    high_quality = [(i, prose(rng, 300)) for i in range(200)]
    low_quality = [
        (200 + i, " ### ".join(split_words(prose(rng, 80)))) for i in range(6)
    ]
    duplicates = [(1_000 + i, low_quality[0][1]) for i in range(150)]
    valid_rows = [*high_quality, high_quality[0], (None, high_quality[1][1])]
    labels_df = table(
        spark, LABELS.schema, [(i, int(i < 200), 0) for i in range(0, 206, 2)]
    )
    docs_df = with_conflicting_columns(
        table(
            spark,
            DOCS_SCHEMA,
            [*valid_rows, *low_quality, *duplicates, (None, None), (0, "too short")],
        )
    )
    assert_same_rows(
        drop_low_quality(docs_df, labels_df),
        [(*row, *CONFLICTING_COLUMNS) for row in valid_rows],
    )


def test_filter_matches_evaluation_without_shuffle_or_join(spark, sample_dir):
    docs_df = DOCUMENTS.read(spark, sample_dir)
    labels_df = LABELS.read(spark, sample_dir)
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert not re.search("Exchange|Join", get_physical_plan(filtered_df))
    assert_same_rows(
        filtered_df.select("doc_id"),
        evaluate_quality(docs_df, labels_df).filter("kept").select("doc_id"),
    )


def test_fitted_model_filters_stream_of_unseen_documents(spark, tmp_path):
    rng = Random(4)
    rows = [
        (i, prose(rng, 300) if i % 30 else " ### ".join(split_words(prose(rng, 80))))
        for i in range(215)
    ]
    labels_df = table(
        spark, LABELS.schema, [(i, int(i % 30 > 0), 0) for i in range(200)]
    )
    model = fit_quality_model(table(spark, DOCS_SCHEMA, rows[:200]), labels_df)

    table(spark, DOCS_SCHEMA, [*rows[200:], (None, None)]).write.parquet(
        f"{tmp_path}/landed"
    )
    filtered_df = (
        spark.readStream.schema(DOCS_SCHEMA)
        .parquet(f"{tmp_path}/landed")
        .filter(model.keeps())
    )
    writer = filtered_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    writer.start(f"{tmp_path}/kept").awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kept"),
        [row for row in rows[200:] if row[0] != 210],
    )


def test_threshold_is_midpoint_of_interval_with_fewest_misclassifications(spark):
    labelled_scores = [
        (3_000, True),
        (4_000, True),
        (6_001, False),
        (7_000, False),
        (9_000, True),
    ]
    assert (
        calibrate_threshold(
            table(spark, "steps int, good boolean", labelled_scores), default=0.9
        )
        == 0.5
    )


def test_forest_scores_outliers_highest_and_is_neutral_for_constant_or_empty_data():
    train_points = np.random.default_rng(3).normal(size=(500, 3))
    test_points = np.array([[0.0, 0, 0], [2, 0, 0], [6, 6, 6]])
    inlier_score, borderline_score, outlier_score = IsolationForest.grow(
        train_points, 50, 64, seed=1
    ).scores(test_points)
    assert inlier_score < borderline_score < 0.65 < outlier_score
    assert IsolationForest.grow(np.ones((9, 3)), 5, 8, seed=1).scores(
        test_points
    ) == pytest.approx(0.5)
    assert IsolationForest.grow(train_points[:0], 5, 8, seed=1).scores(
        test_points
    ) == pytest.approx(0.5)
    assert [expected_path_length(num_rows) for num_rows in (1, 2, 3)] == pytest.approx(
        [0, 1, 5 / 3]
    )
