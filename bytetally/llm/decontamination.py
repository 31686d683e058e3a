"""Benchmark decontamination: find documents that contain an exact or near-duplicate copy of a benchmark item.

The benchmark is split into blocks of bounded size. Each block is indexed (see ``cgk``), sent to the tasks, and
matched against every window of every document in one shuffle-free pass. Each collision is then verified by its
exact edit distance, so there are no false positives.

Texts are compared as sequences of words, ignoring case, punctuation and whitespace.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)

from bytetally.llm.cgk import (
    OOV_SYMBOL,
    MatchSettings,
    CgkLshIndex,
    substring_edit_distance,
    spans,
)
from bytetally.llm.frames import document_key, join_lookup_table, with_offsets
from bytetally.sources.scratch import materialize

# Kana and Han are written without spaces, so each character is treated as a word.
_CJK_OR_NON_WORD = re.compile(r"([\u3041-\u30fa\u3400-\u9fff])|\W")
_NON_LATIN_CHAR = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ɏ]")
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)

# A block's index uses up to ten times the size of its text in each Python worker.
BLOCK_BYTES = 2**23
_BATCH_BYTES = 2**21
_CANDIDATE_BATCH_WORDS = 2**18


def _normalise_text(text: str | None) -> bytes:
    """Return the case-folded words of a text, separated by spaces. Latin-only text skips the slow regex."""
    text = (text or "").casefold()
    if not text.isascii() and _NON_LATIN_CHAR.search(text):
        text = _CJK_OR_NON_WORD.sub(r" \1 ", text)
    return text.encode().translate(_ASCII_NON_ALNUM_TO_SPACE).strip()


class _BlockSearcher:
    """Indexes one benchmark block and searches documents for its items."""

    def __init__(self, texts: list[str], settings: MatchSettings):
        items = [_normalise_text(text).split() for text in texts]
        word_ids = {
            word: word_id for word_id, word in enumerate(sorted(set().union(*items)))
        }
        self.vocabulary = pa.array(list(word_ids), pa.string())
        self.symbols = np.append(
            np.random.default_rng(settings.seed).integers(
                -(2**63), 2**63, len(word_ids)
            ),
            OOV_SYMBOL,
        )
        self.items = [
            self.symbols[[word_ids[word] for word in words]] for words in items
        ]
        self.sizes = np.array([len(item) for item in self.items])
        self.max_edits = settings.max_edits(self.sizes)
        # Symbols are random, so symbol + item index serves as a composite key for the (word, item) pair.
        self.item_words = np.unique(
            np.concatenate([symbols + item for item, symbols in enumerate(self.items)])
        )
        self.index = CgkLshIndex(self.items, settings)

    def _encode(self, normalised_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as one flat array of word symbols and return it with the text boundary offsets."""
        words = pc.ascii_split_whitespace(pa.array(normalised_texts, pa.string()))
        word_ids = pc.index_in(words.flatten(), self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        return self.symbols.take(word_ids.to_numpy()), words.offsets.to_numpy()

    def _share_enough(
        self,
        symbols: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        """Return a mask of the candidate spans that share enough words with their item to possibly match."""
        lookup_keys = symbols[spans(starts, ends - starts)] + np.repeat(
            items, ends - starts
        )
        is_shared = (
            self.item_words.take(
                np.searchsorted(self.item_words, lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        counts = np.bincount(
            np.repeat(np.arange(len(items)), ends - starts), is_shared, len(items)
        )
        return counts >= self.sizes[items] - self.max_edits[items]

    def _stretches(self, symbols: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return candidate spans around the collisions as [document, item, start, end], merging overlaps."""
        items, windows, offsets = self.index.candidates(symbols)
        docs = np.searchsorted(bounds, windows, "right") - 1
        margin = 2 * self.max_edits[items]
        starts = np.maximum(windows - offsets - margin, bounds[docs])
        ends = np.minimum(
            windows - offsets + self.sizes[items] + margin, bounds[docs + 1]
        )
        candidates = np.stack([docs, items, starts, ends], axis=1)
        filtered = []
        batch_ends = (
            np.flatnonzero(np.diff(np.cumsum(ends - starts) // _CANDIDATE_BATCH_WORDS))
            + 1
        )
        for batch in np.split(candidates, batch_ends):
            filtered += batch[self._share_enough(symbols, *batch.T[1:])].tolist()

        merged: list[list[int]] = []
        for doc, item, start, end in sorted(filtered):
            if merged and merged[-1][:2] == [doc, item] and start <= merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], end)
            else:
                merged.append([doc, item, start, end])
        return merged

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, item index and edit distance of every verified match."""
        buffer, buffered_bytes = [], 0
        for row, text in enumerate(texts, 1):
            buffer.append(_normalise_text(text.as_py()))
            buffered_bytes += len(buffer[-1])
            if buffered_bytes < _BATCH_BYTES and row < len(texts):
                continue
            symbols, bounds = self._encode(buffer)
            for doc, item, start, end in self._stretches(symbols, bounds):
                edits = substring_edit_distance(
                    self.items[item].tolist(), symbols[start:end].tolist()
                )
                if edits <= self.max_edits[item]:
                    yield row - len(buffer) + doc, item, edits
            buffer, buffered_bytes = [], 0


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct non-empty items in blocks. A block exceeds ``block_bytes`` by at most one item."""
    items = (
        benchmark.select("item_id", make_valid_utf8("text").alias("text"))
        .filter("text != ''")
        .distinct()
    )
    items_with_offsets = with_offsets(
        items, [], ["item_id", "text"], octet_length("text")
    )
    blocks = materialize(
        items_with_offsets.withColumn("block", floor(col("offset") / block_bytes))
    )
    for (block,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.filter(col("block") == block).toArrow().sort_by("offset")


def _is_clean(text_col: str, items: pa.Table, settings: MatchSettings) -> Column:
    """Return a boolean column that is true if the text contains none of the block's items."""
    searcher = _BlockSearcher(items["text"].to_pylist(), settings)

    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        clean_mask[[row for row, _, _ in searcher.search(texts)]] = False
        return pa.array(clean_mask)

    return arrow_udf(is_clean, "boolean")(make_valid_utf8(text_col))


def _search_block(
    texts: DataFrame, items: pa.Table, settings: MatchSettings, empty_matches: DataFrame
) -> DataFrame:
    searcher = _BlockSearcher(items["text"].to_pylist(), settings)
    item_ids = items["item_id"].combine_chunks()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, item_indices, edits = (
                np.array(list(searcher.search(batch["text"])), np.int32)
                .reshape(-1, 3)
                .T
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "item_id": item_ids.take(item_indices),
                    "edits": edits,
                }
            )

    return materialize(texts.mapInArrow(search_partition, empty_matches.schema))


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, settings: MatchSettings, block_bytes: int
) -> DataFrame:
    """Return the ``key``, ``item_id`` and ``edits`` of every match."""
    null_item_id = lit(None).cast(benchmark.select("item_id").schema[0].dataType)
    empty_matches = texts.select(
        "key", null_item_id.alias("item_id"), lit(None).cast("int").alias("edits")
    ).limit(0)
    block_matches = (
        _search_block(texts, items, settings, empty_matches)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return reduce(DataFrame.union, block_matches, empty_matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, a ``contaminated`` flag, the sorted matching ``item_ids`` and their ``edits``.

    ``benchmark`` has ``item_id`` and ``text``. Items without words never match; all others are searched for,
    with no minimum length. Items that share an id, including null, are reported once with the smallest distance.

    Null and empty texts are clean, and long texts are searched in full. Rows with a null or duplicate id are
    each evaluated on their own text. Other columns are ignored. If the benchmark is empty, all rows are clean.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        make_valid_utf8(text_col).alias("text"),
    )
    matches = _find_matches(texts, benchmark, settings, block_bytes)
    best_matches = matches.groupBy("key", "item_id").agg(F.min("edits").alias("edits"))
    matches_by_doc = best_matches.groupBy("key").agg(
        sort_array(collect_list(struct("item_id", "edits"))).alias("held")
    )
    return join_lookup_table(texts.select("key"), matches_by_doc, "key").select(
        col("key.id").alias(id_col),
        col("held").isNotNull().alias("contaminated"),
        coalesce("held.item_id", array()).alias("item_ids"),
        coalesce("held.edits", array()).alias("edits"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with all columns unchanged.

    Each block is applied as a filter, without a shuffle. The remaining rows are materialized before the next
    block is applied, so a task holds only one index at a time.
    """
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        docs = (materialize(docs) if block_index else docs).filter(
            _is_clean(text_col, items, settings)
        )
    return docs
