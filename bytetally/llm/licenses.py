"""License detection using the Dice coefficient between the word bigrams of a passage and a template.

A license may be a whole file, a paragraph of a header, or a line or sentence within other text, so each of
these is treated as a passage. It may also span several passages, or begin and end inside one, so each template
is also compared with a sliding window of the same word count. All matching is done per row, using built-in
functions and no shuffle.
"""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    arrays_overlap,
    ceil,
    coalesce,
    concat,
    element_at,
    exists,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from bytetally.llm.frames import bind_once
from bytetally.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Templates are embedded in the query plan as literals, so their total size is capped.
MAX_TEMPLATE_CHARS = 2**22

# Delimiters for paragraphs (a line without letters or digits), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", "\n", r"[.!?]\s")
_WORD_PATTERN = r"[a-z\p{L}\p{N}]++(?:\.[0-9]++)*+"
# Spelling variants that are normalised before matching.
_SPELLING_REPLACEMENTS = {"licence": "license", "https:": "http:", "&": " and "}
# Tolerance on the pruning bounds, so that rounding cannot prune a passage that lies exactly on the threshold.
_EPSILON = 1e-9
# A match's rank is its negated Dice coefficient, so that the best match sorts first.
_MATCHES_SCHEMA = "array<struct<rank double, license_id string>>"


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _tokenize(text: Column) -> Column:
    """Split text into runs of letters and digits. A version number such as 2.0 is one token."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _ordered_bigrams(words: Column) -> Column:
    """Return the word bigrams in order, including duplicates."""
    count = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: concat(a, lit(" "), b),
    )


def _distinct_bigrams(passage: Column) -> Column:
    """Return the distinct word bigrams of a passage."""
    return array_distinct(bind_once(_tokenize(passage), _ordered_bigrams))


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS))
    )


def _json_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Return each template's ``license_id``, ``bigrams`` and ``length`` in bigrams, tokenized like the documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    texts = _json_literal([template.text for template in templates], "array<string>")
    bigrams_expr = transform(
        texts,
        lambda text: bind_once(_tokenize(_normalise_text(text)), _ordered_bigrams),
    )
    (bigram_lists,) = spark.range(1).select(bigrams_expr).collect()[0]
    return [
        {
            "license_id": template.license_id,
            "bigrams": list(dict.fromkeys(bigrams)),
            "length": len(bigrams),
        }
        for template, bigrams in zip(templates, bigram_lists)
    ]


def _anchor_words(bigrams: list[str], min_overlap: float) -> Iterator[str]:
    """Yield a template's longest words until a text containing none of them cannot reach ``min_overlap``."""
    uncovered = [bigram.split(" ") for bigram in bigrams]
    while uncovered and len(uncovered) >= min_overlap * len(bigrams):
        yield (anchor := max((word for pair in uncovered for word in pair), key=len))
        uncovered = [pair for pair in uncovered if anchor not in pair]


def _best_template_match(
    bigrams: Column, templates: Column, min_overlap: float
) -> Column:
    """Return the best match among templates whose size allows reaching the threshold, or null if there are none."""

    def within_bounds(template: Column) -> Column:
        size = F.size(template["bigrams"])
        return (size >= min_overlap * F.size(bigrams)) & (
            F.size(bigrams) >= min_overlap * size
        )

    def score_template(template: Column) -> Column:
        shared_count = F.size(array_intersect(bigrams, template["bigrams"]))
        dice = 2 * shared_count / (F.size(bigrams) + F.size(template["bigrams"]))
        return struct((-dice).alias("rank"), template["license_id"].alias("license_id"))

    return array_min(transform(F.filter(templates, within_bounds), score_template))


def _window_starts(
    positions: Column, min_hits: Column, length: Column, last_start: Column
) -> Column:
    """Return the distinct start offsets of windows containing at least ``min_hits`` of the sorted ``positions``."""

    def starts_for_first_hit(position: Column, index: Column) -> Column:
        last_hit = get(positions, index + min_hits - 1)
        first = greatest(last_hit - length + 1, get(positions, index - 1) + 1, lit(0))
        last = least(position, last_start)
        return when(
            last_hit.isNotNull() & (first <= last), sequence(first, last)
        ).otherwise(array())

    return flatten(transform(positions, starts_for_first_hit))


def _matches_template_order(shared: Column, template_bigrams: Column) -> Column:
    """Check that the first half of a window's ``shared`` bigrams mostly comes first in the template too.

    The end of one license followed by the start of another can contain all the bigrams of a third, halves swapped.
    """
    half = floor(F.size(shared) / 2).cast("int")
    overlap = array_intersect(
        F.slice(shared, 1, half),
        F.slice(array_intersect(template_bigrams, shared), 1, half),
    )
    return 2 * F.size(overlap) >= half


def _find_matching_windows(
    doc_bigrams: Column,
    known_positions: Column,
    templates: Column,
    threshold: float,
    min_overlap: float,
) -> Column:
    """Return the windows that reach the threshold against a template of the same length, in document order.

    ``known_positions`` indexes the bigrams that occur in any template. A text shorter than a template is one window.
    """

    def match_template(template: Column, template_index: Column) -> Column:
        template_bigrams = template["bigrams"]
        length = template["length"]

        def score_window(start: Column, bigrams: Column) -> Column:
            return bind_once(
                array_intersect(bigrams, template_bigrams),
                lambda shared: match_or_null(start, bigrams, shared),
            )

        def match_or_null(start: Column, bigrams: Column, shared: Column) -> Column:
            dice = 2 * F.size(shared) / (F.size(bigrams) + F.size(template_bigrams))
            sort_key = struct(
                (-dice).alias("rank"),
                -length,
                template["license_id"].alias("license_id"),
            )
            fields = (
                start.alias("start"),
                (start + length).alias("end"),
                sort_key.alias("order"),
                template_index.alias("template"),
            )
            return when(
                (dice >= threshold) & _matches_template_order(shared, template_bigrams),
                struct(*fields),
            )

        def match_window(start: Column) -> Column:
            return bind_once(
                array_distinct(F.slice(doc_bigrams, start + 1, length)),
                lambda bigrams: score_window(start, bigrams),
            )

        positions = F.filter(
            known_positions,
            lambda position: array_contains(template_bigrams, doc_bigrams[position]),
        )
        min_hits = ceil(min_overlap * F.size(template_bigrams)).cast("int")
        last_start = greatest(F.size(doc_bigrams) - length, lit(0))
        starts = bind_once(
            positions,
            lambda hits: _window_starts(
                hits, greatest(min_hits, lit(1)), length, last_start
            ),
        )
        return when(
            F.size(known_positions) >= min_hits,
            array_compact(transform(starts, match_window)),
        ).otherwise(array())

    return sort_array(flatten(transform(templates, match_template)))


def _suppress_overlapping_windows(
    windows: Column, doc_bigrams: Column, templates: Column
) -> Column:
    """Return each license's best match, dropping windows whose matched bigrams mostly overlap a better window's.

    Competing windows are checked nearest first, and skipped once the license has a match. This avoids an
    all-pairs comparison of windows in texts that contain many notices.
    """

    def matched_bigrams(window: Column, start: Column, end: Column) -> Column:
        return array_intersect(
            F.slice(doc_bigrams, start + 1, end - start),
            templates[window["template"]]["bigrams"],
        )

    def suppresses(other: Column, window: Column) -> Column:
        start = greatest(other["start"], window["start"])
        end = least(other["end"], window["end"])
        shared = array_intersect(
            matched_bigrams(window, start, end), matched_bigrams(other, start, end)
        )
        window_bigrams = matched_bigrams(window, window["start"], window["end"])
        overlaps_and_outranks = (start < end) & (other["order"] < window["order"])
        return when(
            overlaps_and_outranks, 2 * F.size(shared) > F.size(window_bigrams)
        ).otherwise(False)

    def to_candidate(window: Column, index: Column) -> Column:
        match = struct(
            *(window["order"][name].alias(name) for name in ("rank", "license_id"))
        )
        return struct(match.alias("match"), index.alias("index"))

    def select_matches(offsets: Column) -> Column:
        def add_match(acc: Column, candidate: Column) -> Column:
            def is_suppressed_at(offset: Column) -> Column:
                return suppresses(
                    get(windows, candidate["index"] + offset),
                    windows[candidate["index"]],
                )

            is_duplicate = array_contains(
                acc["license_id"], candidate["match"]["license_id"]
            )
            is_suppressed = exists(
                offsets,
                lambda offset: is_suppressed_at(-offset) | is_suppressed_at(offset),
            )
            return when(is_duplicate | is_suppressed, acc).otherwise(
                concat(acc, array(candidate["match"]))
            )

        return aggregate(
            sort_array(transform(windows, to_candidate)),
            _json_literal([], _MATCHES_SCHEMA),
            add_match,
        )

    return bind_once(sequence(lit(1), F.size(windows)), select_matches)


def _best_per_license(ranked: Column) -> Column:
    def best_match(license_id: Column) -> Column:
        rank = element_at(
            ranked["rank"], array_position(ranked["license_id"], license_id).cast("int")
        )
        return struct(license_id.alias("license_id"), (-rank).alias("dice"))

    return transform(array_distinct(ranked["license_id"]), best_match)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
    output_col: str = "licenses",
) -> DataFrame:
    """Add the licenses detected in each text as an array of (``license_id``, best ``dice``), best match first.

    A passage matches its most similar template if the coefficient reaches ``threshold``. A window likewise matches
    the template it was sized for, unless a higher-scoring window (the longer one on a tie) matches over half of its
    matched bigrams in the same span. This keeps one notice from also matching similarly worded licenses.
    Windows in which the template's end precedes its beginning, as between adjacent licenses, are also rejected.

    Two sets can reach the threshold only if they share ``threshold / (2 - threshold)`` of each set. This bound gives
    lossless pruning of templates by size, passages by bigram overlap with all templates, windows by bigram overlap
    with their own template, and texts by anchor words.

    Null and empty texts yield an empty array, and long texts are not truncated. Ties go to the smaller id. Rows are
    processed independently and not deduplicated. An existing ``output_col`` is overwritten; other columns pass through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    compiled = _compile_templates(docs.sparkSession, templates)
    min_overlap = threshold / (2 - threshold) - _EPSILON
    known_bigrams = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    anchors = sorted(
        {
            word
            for template in compiled
            for word in _anchor_words(template["bigrams"], min_overlap)
        }
    )
    candidates = _json_literal(
        compiled, "array<struct<license_id string, bigrams array<string>, length int>>"
    )

    def match_passage(bigrams: Column) -> Column:
        known_count = F.size(
            F.filter(bigrams, lambda bigram: bigram.isin(known_bigrams))
        )
        can_match = known_count >= greatest(min_overlap * F.size(bigrams), lit(1))
        return when(can_match, _best_template_match(bigrams, candidates, min_overlap))

    def match_windows(doc_bigrams: Column) -> Column:
        known_positions = array_compact(
            transform(
                doc_bigrams,
                lambda bigram, position: when(bigram.isin(known_bigrams), position),
            )
        )
        matching_windows = bind_once(
            known_positions,
            lambda positions: _find_matching_windows(
                doc_bigrams, positions, candidates, threshold, min_overlap
            ),
        )
        return bind_once(
            matching_windows,
            lambda windows: _suppress_overlapping_windows(
                windows, doc_bigrams, candidates
            ),
        )

    def find_matches(text: Column, words: Column) -> Column:
        has_anchor = arrays_overlap(words, _json_literal(anchors, "array<string>"))
        passage_matches = transform(
            _split_passages(text),
            lambda passage: bind_once(_distinct_bigrams(passage), match_passage),
        )
        return when(
            has_anchor,
            concat(passage_matches, bind_once(_ordered_bigrams(words), match_windows)),
        ).otherwise(array())

    normalised = _normalise_text(coalesce(text_col, lit("")))
    matches = bind_once(
        normalised,
        lambda text: bind_once(
            _tokenize(text), lambda words: find_matches(text, words)
        ),
    )
    ranked = sort_array(F.filter(matches, lambda match: -match["rank"] >= threshold))
    return docs.withColumn(output_col, bind_once(ranked, _best_per_license))
