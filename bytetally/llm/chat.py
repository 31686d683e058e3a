"""Chat formatting with a black-box template: any function from turns to text.

Turns are rendered incrementally. Comparing consecutive outputs shows which characters a turn added and
whether the template rewrote earlier output. Re-rendering the turn with two placeholder texts locates its
text within those characters, regardless of how the template escapes or trims it.
"""

from collections.abc import Collection, Sequence
from functools import partial
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from bytetally.llm.chat_templates import Template, Turn, PerTurnTemplate, chatml
from bytetally.llm.frames import scalar_arrow_udf, with_offsets
from bytetally.operators.skew import materialize_for_join

_RENDERED_SCHEMA = """
    text string,
    spans array<struct<role string, start long, end long, text_start long, text_end long, in_loss boolean>>,
    rewritten_at int
"""
# Per-turn templates are rendered in batches of this size, which keeps the cost linear without changing the output.
_TURN_BATCH_SIZE = 256


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str, start: int
) -> tuple:
    """Locate a turn's text in ``rendered``, at or after ``start``, by diffing against placeholder renderings."""
    variants = (
        [*turns[:index], Turn(turns[index].role, text), *turns[index + 1 :]]
        for text in "ab"
    )
    rendered_a, rendered_b = (template(variant)[start:] for variant in variants)
    if rendered_a == rendered_b:
        return None, None
    outputs = (rendered_a, rendered_b, rendered[start:])
    prefix_len = len(commonprefix(outputs))
    suffix_len = len(commonprefix([output[prefix_len:][::-1] for output in outputs]))
    return start + prefix_len, len(rendered) - suffix_len


def _render(
    listed: list[dict], template: Template, loss_roles: Collection[str]
) -> tuple:
    turns = [Turn(turn["role"], turn["text"]) for turn in listed]
    rendered, spans, rewritten_at = "", [], None
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        previous, rendered = rendered, template(prefix)
        if not rendered.startswith(previous):
            rewritten_at, rendered = index, template(turns)
            spans = [
                (None, None, *_find_text_span(template, turns, i, rendered, 0))
                for i in range(len(turns))
            ]
            break
        spans.append(
            (
                len(previous),
                len(rendered),
                *_find_text_span(template, prefix, index, rendered, len(previous)),
            )
        )
    return (
        rendered,
        [(role, *span, role in loss_roles) for (role, _), span in zip(turns, spans)],
        rewritten_at,
    )


def _render_per_turn(
    listed: list[dict], template: PerTurnTemplate, loss_roles: Collection[str]
) -> tuple:
    texts, spans, length = [], [], 0
    for start in range(0, len(listed), _TURN_BATCH_SIZE):
        text, batch_spans, _ = _render(
            listed[start : start + _TURN_BATCH_SIZE], template, loss_roles
        )
        for role, *offsets, in_loss in batch_spans:
            spans.append(
                (
                    role,
                    *(
                        None if offset is None else length + offset
                        for offset in offsets
                    ),
                    in_loss,
                )
            )
        texts.append(text)
        length += len(text)
    return "".join(texts), spans, None


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int | None = None,
) -> DataFrame:
    """Render rows (``conv_id``, ``turn``, ``role``, ``text``) as training examples with a loss mask.

    Each output row has ``conv_id``, ``part``, ``whole``, the formatted ``text``, and ``spans``. For each turn,
    ``spans`` holds its ``role``, its rendered range (``start``, ``end``), the range of its text (``text_start``,
    ``text_end``) and ``in_loss``. Offsets are in code points, with exclusive ends. Text that the template omits
    has null offsets.

    If a turn causes the template to rewrite earlier output, ``rewritten_at`` is that turn's index. Ranges can then
    no longer be attributed to turns, so ``start`` and ``end`` are null and texts are located in the final output.

    By default, a conversation of any length is one ``whole`` example, rendered by a single task. The cost is linear
    in the number of turns with a ``PerTurnTemplate``, and quadratic otherwise because every prefix is rendered.

    For consumers that stream conversations, ``max_turns`` prevents any task from holding a longer conversation in
    full. It is split into parts 0, 1, ... of up to that many turns. Parts are not ``whole`` and are not standalone
    examples: their texts concatenate to the full text, and offsets are relative to the start of the part. Splitting
    is only guaranteed to be safe with a ``PerTurnTemplate``, so ``max_turns`` is ignored for other templates.

    A null role or text is treated as empty, and long texts are not truncated. Turns are ordered by ``turn`` (nulls
    last), then by role and text; duplicate rows are kept as repeated turns. Rows with a null id form one
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        struct("conv_id").alias("key"),
        struct(isnull("turn"), "turn", role, text).alias("turn"),
    )
    is_per_turn = isinstance(template, PerTurnTemplate)
    renderer = _render_per_turn if is_per_turn else _render
    render_udf = scalar_arrow_udf(
        partial(renderer, template=template, loss_roles=frozenset(loss_roles)),
        _RENDERED_SCHEMA,
    )

    def build_examples(parts: DataFrame, is_whole: bool) -> DataFrame:
        grouped = parts.groupBy("key", "part").agg(
            sort_array(collect_list("turn")).alias("turns")
        )
        rendered = grouped.select(
            "key.conv_id", "part", render_udf("turns").alias("rendering")
        )
        return rendered.select(
            "conv_id", "part", lit(is_whole).alias("whole"), "rendering.*"
        )

    unsplit_rows = rows.withColumn("part", lit(0).cast("long"))
    if max_turns is None or not is_per_turn:
        return build_examples(unsplit_rows, True)

    oversized_keys = materialize_for_join(
        rows.groupBy("key").count().filter(col("count") > max_turns).select("key")
    )
    numbered_rows = with_offsets(
        rows.join(oversized_keys, "key", "left_semi"), ["key"], ["turn"], lit(1)
    )
    rows_within_limit = unsplit_rows.join(oversized_keys, "key", "left_anti")
    split_rows = numbered_rows.withColumn("part", floor(col("offset") / max_turns))
    return build_examples(rows_within_limit, True).union(
        build_examples(split_rows, False)
    )
