"""NumPy helpers for vectorized processing of text batches.

A batch is stored as one flat array of symbols, plus ``offsets`` such that text ``i`` is
``symbols[offsets[i]:offsets[i + 1]]``. Words, shingles and token ids use the same layout.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
SPACE = ord(" ")

# Odd 64-bit constants: the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Unicode has no cased characters or punctuation beyond its first two planes.
_CASED_CODE_POINTS = 0x20000


class Spans(NamedTuple):
    """Spans in a flat array. Those of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class NormalizedText(NamedTuple):
    """Normalized code points and their positions in the original batch."""

    chars: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray

    def original_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty range of ``chars`` to character positions in its original text."""
        base = self.original_offsets[text_index]
        return int(self.origins[start] - base), int(self.origins[end - 1] + 1 - base)


class SpanHasher:
    """Computes the 64-bit hash of any array span in constant time using polynomial prefix sums."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        powers, self._inverses = (
            _batch_powers() if size <= BATCH_BYTES else _powers(size)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        np.multiply(symbols, powers[:size], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(mix64(raw_hashes) + (ends - starts).astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and those where any key differs from the previous."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` so memory usage is independent of row count."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array without nulls."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each range of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values, split at text boundaries."""
    padded = np.concatenate(([False], mask, [False]))
    previous, current = padded[:-1], padded[1:]
    is_start = current > previous
    is_end = current < previous
    is_start[offsets], is_end[offsets] = current[offsets], previous[offsets]
    starts = np.flatnonzero(is_start)
    return Spans(starts, np.flatnonzero(is_end), np.searchsorted(starts, offsets))


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the byte spans of words delimited by ASCII whitespace."""
    return find_true_runs(
        (data != SPACE) & (data - ord("\t") > ord("\r") - ord("\t")), offsets
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (data - ord("A") < 26).view(np.uint8) * (ord("a") - ord("A"))


def window_hashes(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of ``width``-symbol sliding windows; a shorter text is one window."""
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, width)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    return SpanHasher(symbols)(
        starts, starts + np.repeat(widths, counts)
    ), counts_to_offsets(counts)


def normalize_texts(texts: list[str]) -> NormalizedText:
    """Lowercase the texts and collapse the separators between words into single spaces."""
    offsets = counts_to_offsets([len(text) for text in texts])
    chars = _normalization_table().take(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    )
    in_word = chars != SPACE
    after_word = np.concatenate(([False], in_word))
    after_word[offsets] = False
    positions = np.flatnonzero(in_word | after_word[:-1])
    return NormalizedText(
        chars.take(positions), np.searchsorted(positions, offsets), positions, offsets
    )


@cache
def _normalization_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_CASED_CODE_POINTS] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in map(chr, range(_CASED_CODE_POINTS))
    ]
    return table


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 1 << 64))
    return tuple(np.cumprod(np.full(size + 1, base, np.uint64)) for base in bases)


@cache
def _batch_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BATCH_BYTES)
