"""Document quality filtering: rule-based limits on text statistics, then an isolation forest on the same statistics.

Fitting, calibration and scoring all use the materialized statistics, which take a few dozen bytes per document.
Filtering recomputes the statistics within each partition, so text is never shuffled.
"""

import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    greatest,
    lit,
    xxhash64,
)

from bytetally.llm.frames import scalar_arrow_udf
from bytetally.llm.isolation_forest import IsolationForest
from bytetally.operators.skew import materialize_for_join
from bytetally.sources.scratch import materialize

# The UTF-8 bytes included in each character count. Each code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, string.whitespace.encode()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
_BYTE_CLASSES = np.array(
    [[byte in counted for byte in range(256)] for counted in _COUNTED_BYTES.values()],
    int,
)
STATISTICS = ("n_words", "n_dup_lines", "n_repeat_words", *_COUNTED_BYTES)

# Anomaly scores, and therefore thresholds, are quantized to multiples of 1 / SCORE_SCALE.
SCORE_SCALE = 10_000

# Looks up one of the ``STATISTICS`` by name, returning a column or, for a batch of texts, an array.
_CountGetter = Callable[[str], Column | np.ndarray]


@dataclass(frozen=True)
class QualityRules:
    """Rule-based limits and isolation forest hyperparameters.

    The forest is fitted on at most ``trees * rows_per_tree`` rows, sampled uniformly from all documents within
    the limits. Trees are small so that a common type of low-quality text has too few rows per tree to look normal.
    ``default_threshold`` is used when those documents lack either good or bad labelled examples.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 300
    rows_per_tree: int = 128
    default_threshold: float = 0.65
    seed: int = 42


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words that belong to a trigram occurring more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    repeats = np.fromiter(map(trigram_counts.get, trigrams), int, len(trigrams)) - 1
    return np.count_nonzero(np.convolve(repeats, (1, 1, 1)))


def _compute_text_statistics(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        *char_counts.tolist(),
    )


def rule_statistics(text_col: str) -> Column:
    """Return a struct of the ``STATISTICS`` for the full text. All fields are 0 for null text.

    Blank lines are ignored, and ``n_dup_lines`` counts the lines that duplicate an earlier one.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return scalar_arrow_udf(_compute_text_statistics, schema)(
        col(text_col).cast("binary")
    )


def _violates_limits(
    get_count: _CountGetter, rules: QualityRules
) -> Column | np.ndarray:
    words = get_count("n_words")
    return (words < rules.min_words) | (
        100 * get_count("n_repeat_words") > rules.max_repeat_percent * words
    )


def _feature_ratios(get_count: _CountGetter) -> tuple[tuple, ...]:
    """Return the features as (numerator, denominator) pairs. Ratios keep length alone from causing anomalies."""
    words = get_count("n_words")
    chars = get_count("word_chars")
    symbols = get_count("n_symbols")
    punctuation = get_count("n_punctuation")
    capitals = get_count("n_capitals")
    return (
        (chars, words),
        (symbols, words),
        (symbols, chars),
        (punctuation, words),
        (punctuation, chars),
        (capitals, chars),
        (chars - punctuation - capitals, chars),
        (get_count("n_repeat_words"), words),
    )


def _features() -> Column:
    return array(
        *(
            numerator / greatest(denominator, lit(1))
            for numerator, denominator in _feature_ratios(col)
        )
    )


def _to_matrix(features: pa.Array) -> np.ndarray:
    values = features.flatten().to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _fit_forest(candidates: DataFrame, rules: QualityRules) -> IsolationForest:
    """Fit the forest on deduplicated feature vectors, so that heavily duplicated spam does not look normal."""
    sample_size = rules.trees * rules.rows_per_tree
    uniform_hash = xxhash64("features", lit(rules.seed)) / 2.0**64 + 0.5
    hashed = candidates.select(_features().alias("features")).withColumn(
        "draw", uniform_hash
    )
    distinct_count = hashed.agg(approx_count_distinct("draw")).first()[0]
    # Sample the lowest hashes. Prefiltering to twice their expected range keeps them all and avoids a full shuffle.
    prefiltered = hashed.filter(
        col("draw") * distinct_count <= 2 * sample_size
    ).distinct()
    sample = (
        prefiltered.orderBy("draw")
        .limit(sample_size)
        .toArrow()["features"]
        .combine_chunks()
    )
    return IsolationForest.grow(
        _to_matrix(sample), rules.trees, rules.rows_per_tree, rules.seed
    )


def _quantize_scores(forest: IsolationForest, features: np.ndarray) -> np.ndarray:
    return np.rint(forest.scores(features) * SCORE_SCALE).astype(np.int32)


def _quantized_score_column(forest: IsolationForest) -> Column:
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(_quantize_scores(forest, _to_matrix(features)))

    return arrow_udf(score_batch, "int")(_features())


def calibrate_threshold(labelled: DataFrame, default: float) -> float:
    """Return the rejection threshold that minimizes misclassifications over all labelled rows.

    ``labelled`` holds the quantized score (``steps``) and the label (``good``). Ties resolve to the median
    threshold, which leaves a margin on both sides. Returns ``default`` if either class has no examples.
    """
    counts = np.zeros((2, SCORE_SCALE + 1), int)
    for is_good, quantized_score, row_count in (
        labelled.groupBy("good", "steps").count().collect()
    ):
        counts[int(is_good), quantized_score] = row_count
    bad_accepted, good_accepted = counts.cumsum(axis=1)
    if not bad_accepted[-1] or not good_accepted[-1]:
        return default
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_thresholds = np.flatnonzero(errors == errors.min())
    return int(best_thresholds[len(best_thresholds) // 2]) / SCORE_SCALE


@dataclass(frozen=True)
class QualityModel:
    """The rule-based limits, with the isolation forest and threshold fitted to a corpus."""

    rules: QualityRules
    forest: IsolationForest
    threshold: float

    def keeps(self, text_col: str = "text") -> Column:
        """Return whether a text passes the quality filter; false for null. Stateless, so it also works on streams."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            statistics = np.array(
                [_compute_text_statistics(text.as_py()) for text in texts], np.int64
            )
            get_count = dict(
                zip(STATISTICS, statistics.reshape(-1, len(STATISTICS)).T)
            ).get
            features = np.column_stack(
                [
                    numerator / np.maximum(denominator, 1)
                    for numerator, denominator in _feature_ratios(get_count)
                ]
            )
            is_inlier = (
                _quantize_scores(self.forest, features) / SCORE_SCALE <= self.threshold
            )
            return pa.array(is_inlier & ~_violates_limits(get_count, self.rules))

        return arrow_udf(predict_batch, "boolean")(col(text_col).cast("binary"))


def _compute_document_statistics(
    docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    statistics = docs.select(
        col(id_col).alias("id"), rule_statistics(text_col).alias("counts")
    )
    return materialize(statistics.select("id", "counts.*"))


def _fit_model(
    statistics: DataFrame, labels: DataFrame, rules: QualityRules, id_col: str
) -> QualityModel:
    candidates = statistics.filter(~_violates_limits(col, rules))
    forest = _fit_forest(candidates, rules)
    valid_labels = labels.select(
        col(id_col).alias("id"), (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    labelled = candidates.join(materialize_for_join(valid_labels.distinct()), "id")
    threshold = calibrate_threshold(
        labelled.select(_quantized_score_column(forest).alias("steps"), "good"),
        rules.default_threshold,
    )
    return QualityModel(rules, forest, threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model that ``evaluate_quality`` uses, so that it can be applied to new documents."""
    return _fit_model(
        _compute_document_statistics(docs, id_col, text_col), labels, rules, id_col
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``STATISTICS``, ``base_failed``, ``anomaly_score``, ``threshold`` and ``kept``.

    A document is kept if it is within the rule-based limits and scores no higher than the threshold, which is
    calibrated on all ``labels`` (the id column, and ``quality``: 1 good, 0 bad). Labels containing a null are
    ignored, and duplicate labels count once.

    Null or empty text has no words and fails the limits; long text is not truncated. Rows with a null or
    duplicate id are each evaluated on their own text. Other columns are ignored. Empty input returns no rows.
    """
    statistics = _compute_document_statistics(docs, id_col, text_col)
    model = _fit_model(statistics, labels, rules, id_col)
    fails_limits = _violates_limits(col, rules)
    score = _quantized_score_column(model.forest) / SCORE_SCALE
    return statistics.select(
        col("id").alias(id_col),
        *STATISTICS,
        fails_limits.alias("base_failed"),
        score.alias("anomaly_score"),
        lit(model.threshold).alias("threshold"),
        (~fails_limits & (score <= model.threshold)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all columns unchanged."""
    return docs.filter(
        fit_quality_model(docs, labels, rules, id_col, text_col).keeps(text_col)
    )
