"""Tests for license detection, using handwritten cases and a brute-force comparison against every template."""

import re
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from bytetally.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from bytetally.llm.licenses import scan_licenses
from bytetally.llm.queries import document_licenses
from bytetally.llm.tables import DOCUMENTS
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose, table
from tests.physical import get_physical_plan


def get_longest_template(license_id: str) -> str:
    return max(
        (
            template.text
            for template in DEFAULT_TEMPLATES
            if template.license_id == license_id
        ),
        key=len,
    )


def collect_licenses(spark, texts, **options) -> list[list[tuple]]:
    docs_df = table(spark, DOCS_SCHEMA, enumerate(texts)).withColumn(
        "licenses", lit("replaced")
    )
    return [
        list(map(tuple, row.licenses))
        for row in scan_licenses(docs_df, **options).collect()
    ]


def test_detects_license_files_headers_and_notices(spark):
    header = "".join(
        f"# {line}\n" for line in get_longest_template("GPL-3.0-or-later").splitlines()
    )
    cases = {
        "Copyright (c) 2020 Someone Invented\n" + get_longest_template("MIT"): ["MIT"],
        get_longest_template("BSD-2-Clause"): ["BSD-2-Clause"],
        get_longest_template("BSD-3-Clause").replace(
            "the copyright holder", "Invented Ltd"
        ): ["BSD-3-Clause"],
        f"#!/bin/sh\n{header}#\n" + "echo one two three\n" * 40: ["GPL-3.0-or-later"],
        f"{prose(Random(1), 50_000)}. RELEASED under the MIT licence! Enjoy.": ["MIT"],
        "All rights reserved. Licensed under CC BY-NC 4.0": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "The prisoner was released under the terms of a pardon.": [],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    assert [
        [name for name, _ in matches] for matches in collect_licenses(spark, cases)
    ] == list(cases.values())


def amid_prose(text: str) -> str:
    """Embed the text in a long synthetic document."""
    return f"{prose(Random(3), 400)} {text} {prose(Random(4), 400)}"


def test_detects_multi_paragraph_license_in_long_document(spark):
    paragraphs = re.sub(
        r"\n+(?=\d\. |THIS SOFTWARE)", "\n\n", get_longest_template("BSD-2-Clause")
    )
    assert (
        collect_licenses(spark, [paragraphs, amid_prose(f"\n{paragraphs}\n")])
        == [[("BSD-2-Clause", 1.0)]] * 2
    )


def test_detects_notice_mid_sentence(spark):
    sentence = "This project is licensed under the MIT License - see the LICENSE file for details."
    assert (
        collect_licenses(spark, [sentence, amid_prose(sentence)])
        == [[("MIT", 1.0)]] * 2
    )


def test_embedded_template_is_not_misclassified_as_similar_license(spark):
    texts = [
        amid_prose(" ".join(template.text.split()).rstrip("."))
        for template in DEFAULT_TEMPLATES
    ]
    assert collect_licenses(spark, texts) == [
        [(template.license_id, 1.0)] for template in DEFAULT_TEMPLATES
    ]


def test_adjacent_and_repeated_licenses_do_not_suppress_each_other(spark):
    interrupted = get_longest_template("BSD-2-Clause").replace(
        "distribution.", "distribution, all rights reserved."
    )
    edited = (
        get_longest_template("BSD-3-Clause")
        .replace("the copyright holder", "Invented Ltd")
        .replace("HOLDER OR", "OWNER OR")
    )
    bulleted = "Copyright 2020 Invented Ltd.\n" + re.sub(r"\n\d\. ", "\n * ", edited)
    cases = {
        edited * 2: ["BSD-3-Clause"],
        bulleted * 2: ["BSD-3-Clause"],
        interrupted: ["LicenseRef-All-Rights-Reserved", "BSD-2-Clause"],
        "offered under the Apache License, Version 2.0 or "
        + get_longest_template("MIT").strip(): ["MIT", "Apache-2.0"],
        get_longest_template("BSD-3-Clause") * 20: ["BSD-3-Clause"],
        get_longest_template("BSD-3-Clause") * 20
        + get_longest_template("BSD-2-Clause"): ["BSD-2-Clause", "BSD-3-Clause"],
        "this work is licensed under CC BY-NC 4.0 and " * 3000: ["CC-BY-NC-4.0"],
    }
    assert [
        [name for name, _ in matches]
        for matches in collect_licenses(spark, map(amid_prose, cases))
    ] == list(cases.values())


def test_dice_threshold_is_inclusive_and_ties_break_by_smallest_id(spark):
    templates = [
        LicenseTemplate("y", "a b c d"),
        LicenseTemplate("x", "a b c d"),
        LicenseTemplate("wordless", ""),
    ]
    assert collect_licenses(spark, ["a b c", "a b c", "a b"], templates=templates) == [
        [("x", 0.8)],
        [("x", 0.8)],
        [],
    ]
    assert collect_licenses(spark, ["a b c"], templates=[]) == [[]]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    def get_bigrams(text: str) -> set:
        return set(zip(text.split(), text.split()[1:]))

    def find_best_match(text: str) -> list[tuple]:
        bigrams = get_bigrams(text)
        neg_dice, name = min(
            (
                -2
                * len(bigrams & get_bigrams(t))
                / (len(bigrams) + len(get_bigrams(t))),
                name,
            )
            for name, t in templates
        )
        return [(name, -neg_dice)] if -neg_dice >= threshold else []

    def has_similar_order(window: list, template_bigrams: list) -> bool:
        shared = set(window) & set(template_bigrams)
        window_head, template_head = (
            set(sorted(shared, key=seq.index)[: len(shared) // 2])
            for seq in (window, template_bigrams)
        )
        return 2 * len(window_head & template_head) >= len(window_head)

    def find_window_matches(text: str) -> list[tuple]:
        bigrams = list(pairwise(text.split()))
        candidates = []
        for name, template_text in templates:
            template_bigrams, window_size = (
                get_bigrams(template_text),
                len(template_text.split()) - 1,
            )
            for start in range(max(len(bigrams) - window_size, 0) + 1):
                window = bigrams[start : start + window_size]
                dice = (
                    2
                    * len(set(window) & template_bigrams)
                    / (len(set(window)) + len(template_bigrams))
                )
                if dice >= threshold and has_similar_order(
                    window, list(pairwise(template_text.split()))
                ):
                    candidates.append(
                        (
                            (-dice, -window_size, name),
                            {
                                hit
                                for hit in enumerate(window, start)
                                if hit[1] in template_bigrams
                            },
                        )
                    )

        def count_distinct(hits: set) -> int:
            return len({bigram for _, bigram in hits})

        return [
            (rank[2], -rank[0])
            for rank, hits in candidates
            if not any(
                other_rank < rank
                and 2 * count_distinct(hits & other_hits) > count_distinct(hits)
                for other_rank, other_hits in candidates
            )
        ]

    def get_expected_licenses(text: str) -> list[tuple]:
        best_scores = dict(sorted(find_best_match(text) + find_window_matches(text)))
        return sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))

    rng = Random(2)
    templates = [
        LicenseTemplate(f"t{size:02}", " ".join(rng.choices("abcdefghij", k=size)))
        for size in range(2, 40, 3)
    ]
    texts = []
    for _ in range(400):
        words = [
            word for word in rng.choice(templates).text.split() if rng.random() < 0.93
        ]
        texts.append(
            " ".join(
                words[rng.randrange(6) :] + rng.choices("ijklmn", k=rng.randrange(9))
            )
        )
    expected = list(map(get_expected_licenses, texts))
    assert 20 < sum(map(bool, expected)) < 380
    assert (
        collect_licenses(spark, texts, templates=templates, threshold=threshold)
        == expected
    )


def test_sample_scan_uses_no_python_udf_or_shuffle(spark, sample_dir):
    licenses_df = document_licenses(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange|ExistingRDD", get_physical_plan(licenses_df)
    )
    mit_docs_df = DOCUMENTS.read(spark, sample_dir).filter(
        col("text").rlike(r"(?m)^Released under the MIT License\.$")
    )
    detected_ids = {
        row.doc_id for row in licenses_df.collect() if "MIT" in dict(row.licenses)
    }
    assert detected_ids == {row.doc_id for row in mit_docs_df.collect()} != set()
