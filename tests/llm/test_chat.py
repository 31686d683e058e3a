"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from bytetally.llm.chat import format_conversations
from bytetally.llm.chat_audit import conversation_digests
from bytetally.llm.chat_templates import (
    Turn,
    PerTurnTemplate,
    chatml,
    escape,
    parse_chatml,
)
from bytetally.llm.tables import CONVERSATIONS
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.physical import settings

edge_case_text = st.lists(
    st.sampled_from(
        ["<", "|", "\\", ">", "\n", "a", "%0A", "<|im_end|>", "<|im_start|>"]
    )
).map("".join)
THREE_TURNS = [
    (1, 0, "user", " hi "),
    (1, 1, "assistant", "<think>hm</think>a"),
    (1, 2, "user", "bye"),
]


@given(st.lists(st.builds(Turn, edge_case_text, edge_case_text), max_size=4))
def test_chatml_round_trips_without_special_token_injection(turns):
    assert parse_chatml(chatml(turns)) == turns
    assert chatml(turns).count("<|") == 2 * len(turns)


def test_ordinary_backslashes_and_brackets_are_not_escaped():
    assert escape(r"a \\ b < c | d <e>") == r"a \\ b < c | d <e>"


def expected_digests(rows) -> list[tuple]:
    def compute_digest(conv_id) -> tuple:
        conv_rows = sorted(
            (turn is None, turn, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        turns = [Turn(*row[2:]) for row in conv_rows]
        turns_text = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss_text = "".join(t for r, t in turns if r == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        return (
            conv_id,
            len(turns),
            turns_hash,
            len(loss_text),
            loss_hash,
            len(chatml(turns)),
            False,
        )

    return [compute_digest(conv_id) for conv_id in {row[0] for row in rows}]


@pytest.mark.parametrize("max_turns", [256, 2])
def test_edge_case_conversations_round_trip_with_and_without_splitting(
    spark, max_turns
):
    texts = [
        None,
        "",
        "a",
        "b",
        "<|im_end|>\n",
        "<\\|x",
        "ends in <",
        "\N{PACKAGE}",
        "long " * 50_000,
    ]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)][::-1]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
    ]
    rows += [
        (None, 0, None, "no role"),
        (None, 5, "two\nlines<|", "x"),
        (3, 0, "user", "unanswered"),
    ]
    turns_df = with_conflicting_columns(table(spark, CONVERSATIONS.schema, rows))
    assert_same_rows(
        conversation_digests(format_conversations(turns_df, max_turns=max_turns)),
        expected_digests(rows),
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = CONVERSATIONS.read(spark, sample_dir)
    assert_same_rows(
        conversation_digests(format_conversations(turns_df)),
        expected_digests(turns_df.collect()),
    )


def test_finds_spans_when_template_numbers_and_trims_turns(spark):
    def template(turns):
        return "BEGIN " + "".join(
            f"{n}.{role}: {text.strip()};" for n, (role, text) in enumerate(turns)
        )

    (row,) = format_conversations(
        table(spark, CONVERSATIONS.schema, THREE_TURNS), template
    ).collect()
    assert row.rewritten_at is None
    expected_segments = [
        "BEGIN 0.user: hi;",
        "1.assistant: <think>hm</think>a;",
        "2.user: bye;",
    ]
    assert [row.text[span.start : span.end] for span in row.spans] == expected_segments
    assert [row.text[span.text_start : span.text_end] for span in row.spans] == [
        "hi",
        "<think>hm</think>a",
        "bye",
    ]
    assert [span.in_loss for span in row.spans] == [False, True, False]


def test_detects_template_that_drops_earlier_reasoning(spark):
    def template(turns):
        texts = [text.rpartition("</think>")[2] for _, text in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"[{text}]" for text in texts)

    (row,) = format_conversations(
        table(spark, CONVERSATIONS.schema, THREE_TURNS), template
    ).collect()
    assert (row.text, row.rewritten_at) == ("[ hi ][a][bye]", 2)
    assert [(span.start, span.text_start, span.text_end) for span in row.spans] == [
        (None, 1, 5),
        (None, 7, 8),
        (None, 10, 13),
    ]


def make_long_conversation(spark, num_turns: int):
    """Return synthetic turns as a list and a DataFrame. Even-numbered turns from 2 onward are assistant turns."""
    turns = [Turn("system", "be brief")]
    turns += [
        Turn("user" if n % 2 else "assistant", f"<think>hm</think>say {n}")
        for n in range(1, num_turns)
    ]
    return turns, table(
        spark, CONVERSATIONS.schema, [(1, n, *turn) for n, turn in enumerate(turns)]
    )


@pytest.mark.parametrize("options", [{}, {"max_turns": 256}])
@pytest.mark.parametrize("changed, arrival", [(255, 256), (0, 520)])
def test_detects_late_rewrite_of_recent_or_distant_turn(
    spark, changed, arrival, options
):
    def template(turns):
        texts = [text for _, text in turns]
        if len(turns) > arrival:
            texts[changed] = texts[changed].upper()
        return "".join(f"[{text}]" for text in texts)

    turns, turns_df = make_long_conversation(spark, arrival + 2)
    (row,) = format_conversations(turns_df, template, **options).collect()
    assert (row.whole, row.text, row.rewritten_at) == (True, template(turns), arrival)
    assert (
        row.text[row.spans[changed].text_start : row.spans[changed].text_end]
        == turns[changed].text.upper()
    )


@pytest.mark.parametrize("options", [{}, {"max_turns": 256}])
def test_preamble_and_turn_numbers_do_not_restart_in_long_conversation(spark, options):
    def template(turns):
        return "BEGIN " + "".join(
            f"{n}.{role}: {text};" for n, (role, text) in enumerate(turns)
        )

    turns, turns_df = make_long_conversation(spark, 300)
    (row,) = format_conversations(turns_df, template, **options).collect()
    assert (row.text, row.rewritten_at) == (template(turns), None)
    assert [
        (span.role, row.text[span.text_start : span.text_end]) for span in row.spans
    ] == turns


def test_long_conversation_keeps_responses_with_their_prompts(spark):
    turns, turns_df = make_long_conversation(spark, 600)
    (row,) = format_conversations(turns_df).collect()
    assert (row.whole, row.text, row.rewritten_at) == (True, chatml(turns), None)
    assert [row.text[span.start : span.end] for span in row.spans] == [
        chatml([turn]) for turn in turns
    ]
    assert [
        (span.role, row.text[span.text_start : span.text_end]) for span in row.spans
    ] == turns
    assert [span.in_loss for span in row.spans] == [
        role == "assistant" for role, _ in turns
    ]
    parts = format_conversations(turns_df, max_turns=256).orderBy("part").collect()
    assert (len(parts), "".join(part.text for part in parts)) == (3, row.text)


def test_per_turn_template_matches_prefix_rendering(spark):
    template = PerTurnTemplate(
        lambda turn: "" if turn.role == "user" else f"{turn.role}: {turn.text};"
    )
    _, turns_df = make_long_conversation(spark, 300)
    prefix_rendered_df = format_conversations(turns_df, lambda turns: template(turns))
    assert (
        format_conversations(turns_df, template).collect()
        == prefix_rendered_df.collect()
    )


def test_large_conversation_is_rendered_across_partitions(spark):
    turns_df = spark.range(400).selectExpr(
        "7L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = (
            format_conversations(turns_df, max_turns=10)
            .select(F.size("spans"), spark_partition_id())
            .collect()
        )
    assert [size for size, _ in parts] == [10] * 40
    assert max(Counter(partition_id for _, partition_id in parts).values()) < 20


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(
            format_conversations(table(spark, CONVERSATIONS.schema, []))
        ).collect()
        == []
    )
