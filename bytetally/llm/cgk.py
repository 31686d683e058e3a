"""Task-local LSH index for finding approximate matches of benchmark items in a sequence of words.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the current word, then advances or stays based on a random bit that depends only on the step and the word. Walks
over two similar sequences diverge at an edit and quickly resynchronize, so a small edit distance becomes a
small Hamming distance, which can be detected by sampling a few coordinates (Zhang and Zhang, 2017).

Words are encoded as random 64-bit symbols. Out-of-vocabulary (OOV) words, which appear in no item, all map
to ``OOV_SYMBOL``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

OOV_SYMBOL = 0x2545F4914F6CDD1D
MAX_WINDOW_WORDS = 64

# A walk advances once every two steps on average, and by at most one word per step.
_STEPS_PER_WORD = 2
_END_PADDING = np.full(_STEPS_PER_WORD * MAX_WINDOW_WORDS, OOV_SYMBOL)
_KEY_MULTIPLIER = 0x5851F42D4C957F2D
_GOES_ON, _ENDS = 1, 2
_CALIBRATION_TRIALS = 2_000
_MAX_REPETITIONS = 1_000


@dataclass(frozen=True)
class MatchSettings:
    """Edit distance threshold and recall target for matching passages to benchmark items.

    A passage matches if its word-level edit distance to the item is at most ``max_edit_percent`` percent of the
    item's length, rounded down. Exact copies are always found. Copies with the maximum number of edits, at random
    positions, are found with probability ``target_recall``. Increasing ``sampled_symbols`` produces fewer
    false-positive candidates but requires more LSH tables.
    """

    max_edit_percent: int = 15
    target_recall: float = 0.95
    sampled_symbols: int = 4
    seed: int = 42

    def __post_init__(self):
        if not (
            0 <= self.max_edit_percent <= 30
            and 0 < self.target_recall < 1
            and self.sampled_symbols >= 4
        ):
            raise ValueError(
                "need 0 to 30 percent of edits, a recall between 0 and 1, and 4 or more sampled symbols"
            )

    def max_edits(self, num_words):
        """Return the maximum number of edits allowed for an item of ``num_words`` words."""
        return num_words * self.max_edit_percent // 100


class _ItemChunk(NamedTuple):
    """An item, or a chunk of a long item. If an item is within the edit rate, so is at least one of its chunks."""

    item: int
    offset: int
    symbols: np.ndarray


def _flatten_sequences(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the sequences into one padded array and return it with their start and end offsets."""
    bounds = np.cumsum([0, *map(len, sequences)])
    return np.concatenate([*sequences, _END_PADDING]), bounds[:-1], bounds[1:]


class _LshTable:
    """A hash table of item chunks, keyed by sampled coordinates of one CGK random walk.

    A chunk's key hashes the sampled symbols until the walk passes the end of the chunk; the rest of its embedding
    is padding. A single walk from a given word therefore covers windows of every size that start there.
    """

    def __init__(
        self, chunks: tuple[np.ndarray, ...], num_samples: int, rng: np.random.Generator
    ):
        symbols, positions, ends = chunks
        num_steps = int(_STEPS_PER_WORD * np.mean(ends - positions))
        sampled_steps = np.unique(
            (
                (np.arange(num_samples) + rng.random(num_samples))
                * num_steps
                / num_samples
            ).astype(int)
        )
        step_multipliers = rng.integers(-(2**63), 2**63, num_steps) | 1
        self.legs = np.split(step_multipliers, sampled_steps)[:-1]

        slot_bits = max(12, (4 * num_samples * len(ends)).bit_length())
        self.marks = np.zeros(2**slot_bits, np.uint8)
        self.shift = 64 - slot_bits
        keys = final_keys = np.zeros(len(ends), np.int64)
        for segment in self.legs:
            positions, keys = self._advance(symbols, positions, keys, segment)
            self.marks[keys[positions < ends] >> self.shift] = _GOES_ON
            final_keys = np.where(positions < ends, keys, final_keys)
        self.marks[final_keys >> self.shift] |= _ENDS
        self.pieces = np.argsort(final_keys).astype(np.int32)
        self.keys = final_keys[self.pieces]

    @staticmethod
    def _advance(
        symbols: np.ndarray,
        positions: np.ndarray,
        keys: np.ndarray,
        segment: np.ndarray,
    ):
        """Advance each walk to the next sampled coordinate and hash the symbol there into its key."""
        for multiplier in segment:
            positions = positions + (symbols.take(positions) * multiplier < 0)
        return positions, (keys + symbols.take(positions)) * _KEY_MULTIPLIER

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window starts and the chunks they collide with. A walk is pruned once no key shares its prefix."""
        positions = starts
        keys = np.zeros(len(starts), np.int64)
        for segment in self.legs:
            positions, keys = self._advance(symbols, positions, keys, segment)
            flags = self.marks.take(keys >> self.shift)
            active = np.flatnonzero(flags != 0)
            if not len(active):
                return
            starts = starts[active]
            positions = positions[active]
            keys = keys[active]
            terminal = np.flatnonzero(flags[active] >= _ENDS)
            lower_bounds = np.searchsorted(self.keys, keys[terminal])
            counts = np.searchsorted(self.keys, keys[terminal], "right") - lower_bounds
            yield np.repeat(starts[terminal], counts), self.pieces[
                spans(lower_bounds, counts)
            ]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _apply_random_edits(
    symbols: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with ``num_edits`` random word substitutions, deletions or insertions."""
    edited = [[symbol] for symbol in symbols.tolist()]
    for position in rng.permutation(len(edited))[:num_edits]:
        edited[position] = ([OOV_SYMBOL], [], [OOV_SYMBOL, *edited[position]])[
            rng.integers(3)
        ]
    return np.array([symbol for group in edited for symbol in group], np.int64)


class _LengthBucket:
    """Chunks within a factor of two in length, indexed by enough LSH tables to reach the target recall."""

    def __init__(
        self,
        chunks: list[_ItemChunk],
        settings: MatchSettings,
        rng: np.random.Generator,
    ):
        items, offsets, sequences = zip(*chunks)
        self.items = np.array(items)
        self.offsets = np.array(offsets)
        self.edits_by_size = {
            len(symbols): settings.max_edits(len(symbols)) for symbols in sequences
        }

        # Recall is measured on edited copies, and must exceed the target by twice its standard error.
        source_ids = rng.integers(len(chunks), size=_CALIBRATION_TRIALS)
        edited_copies = [
            _apply_random_edits(
                sequences[i], self.edits_by_size[len(sequences[i])], rng
            )
            for i in source_ids
        ]
        trial_symbols, trial_starts, _ = _flatten_sequences(edited_copies)
        target = settings.target_recall
        required_recall = min(
            1.0, target + 2 * math.sqrt(target * (1 - target) / _CALIBRATION_TRIALS)
        )
        flattened = _flatten_sequences(sequences)
        found = np.zeros(_CALIBRATION_TRIALS, bool)
        self.repetitions: list[_LshTable] = []
        while found.mean() < required_recall:
            if len(self.repetitions) == _MAX_REPETITIONS:
                raise ValueError(
                    f"recall stays at {found.mean():.3f}; allow fewer edits or sample fewer symbols"
                )
            self.repetitions.append(_LshTable(flattened, settings.sampled_symbols, rng))
            for starts, chunk_ids in self.repetitions[-1].collisions(
                trial_symbols, trial_starts[~found]
            ):
                trials = np.searchsorted(trial_starts, starts)
                found[trials[source_ids[trials] == chunk_ids]] = True

    def windows(self, oov_prefix_sums: np.ndarray, num_words: int) -> np.ndarray:
        """Return the starts of windows that could match a chunk, given that each OOV word costs one edit."""
        is_candidate = np.zeros(num_words, bool)
        for size, max_edits in self.edits_by_size.items():
            is_candidate |= (
                oov_prefix_sums[size : size + num_words] - oov_prefix_sums[:num_words]
                <= max_edits
            )
        return np.flatnonzero(is_candidate)


class CgkLshIndex:
    """Locality-sensitive hashing (LSH) index over the CGK embeddings of items, each an array of symbols."""

    def __init__(self, items: Sequence[np.ndarray], settings: MatchSettings):
        chunks_by_bucket = defaultdict(list)
        for item, symbols in enumerate(items):
            bounds = (
                np.linspace(
                    0, len(symbols), math.ceil(len(symbols) / MAX_WINDOW_WORDS) + 1
                )
                .astype(int)
                .tolist()
            )
            for start, end in pairwise(bounds):
                chunks_by_bucket[(end - start - 1).bit_length()].append(
                    _ItemChunk(item, start, symbols[start:end])
                )
        rng = np.random.default_rng([settings.seed, len(items)])
        self.classes = [
            _LengthBucket(chunks, settings, rng)
            for _, chunks in sorted(chunks_by_bucket.items())
        ]

    def candidates(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, the window start and the chunk's word offset in the item for each collision."""
        num_words, symbols = len(symbols), np.concatenate([symbols, _END_PADDING])
        oov_prefix_sums = np.cumsum(
            np.concatenate([[False], symbols == OOV_SYMBOL]), dtype=np.int32
        )
        results = [np.zeros((3, 0), int)]
        for bucket in self.classes:
            windows, pairs = bucket.windows(oov_prefix_sums, num_words), [
                np.zeros(0, int)
            ]
            for table in bucket.repetitions if len(windows) else ():
                pairs += (
                    starts + chunk_ids.astype(int) * num_words
                    for starts, chunk_ids in table.collisions(symbols, windows)
                )
            chunk_ids, starts = np.divmod(
                np.unique(np.concatenate(pairs)), max(num_words, 1)
            )
            results.append(
                np.stack([bucket.items[chunk_ids], starts, bucket.offsets[chunk_ids]])
            )
        return tuple(np.concatenate(results, axis=1))


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the exact minimum edit distance between the pattern and any substring of the text (Myers, 1999).

    Bit ``i`` of ``v_pos`` and ``v_neg`` encodes the vertical delta (+1 and -1, respectively) between row ``i``
    and the row above it in the current column of the distance matrix.
    """
    match_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    last_row = len(pattern) - 1
    row_mask = (1 << len(pattern)) - 1
    v_pos, v_neg = row_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & row_mask
        v_neg = h_pos << 1 & diag_zero & row_mask
        min_distance = min(min_distance, distance)
    return min_distance
