"""Compute digests of formatted conversations so that they can be verified against the input turns."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bytetally.llm.chat_templates import parse_chatml, unescape

_DIGEST_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    rewrites_history boolean
"""
_ROW_BATCH_SIZE = 256


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in parse_chatml(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in filter(itemgetter("in_loss"), part["spans"]):
            loss_text = unescape(part["text"][span["text_start"] : span["text_end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
        totals["rewrites_history"] |= part["rewritten_at"] is not None
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Return one digest row per conversation, using only the ChatML output of ``format_conversations``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text included in the loss. Partial digests cannot be merged, so the parts of an oversized
    conversation are shuffled to one partition and hashed in order. Whole conversations are not shuffled.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROW_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        conversations = groupby(
            (part for rows in slices for part in rows.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            {"conv_id": conv_id} | _compute_digest(parts)
            for conv_id, parts in conversations
        )
        while digest_batch := list(islice(digests, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    sorted_parts = (
        formatted.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.where("whole")
        .mapInArrow(digest_partition, schema)
        .union(sorted_parts.mapInArrow(digest_partition, schema))
    )
