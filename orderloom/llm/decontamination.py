"""Find exact and fuzzy benchmark matches in documents using q-gram filtering and banded alignment.

By the q-gram lemma, a window of ``w`` characters that matches with ``k`` edits shares at least
``w + 1 - q * (k + 1)`` q-grams with the text, all on ``k + 1`` adjacent diagonals. Shared q-grams
are therefore counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006), and only
the bands that meet this threshold are aligned. The filter has no false negatives, and the corpus
is not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.folders import Workspace
from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    SPACE,
    NormalizedText,
    changes,
    normalize_texts,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    split_text_batches,
)
from orderloom.llm.corpus import deduplicate_by_id, select_texts

BLOCK_CHARS = 1_000_000

_HITS_AT_ONCE = 500_000
_ALIGNMENT_BATCH_SIZE = 4096
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "item_id", "start", "end", "edits"), pa.int64())
)


@dataclass(frozen=True)
class MatchRule:
    """Contamination match criteria, applied to lower-cased, whitespace-normalized text.

    Each benchmark item is split into sliding windows of ``window`` characters (about 13 words), one
    every ``stride`` characters plus one at the end; a shorter item is a single window. A document is
    contaminated if it matches any window within that window's edit budget. Items shorter than
    ``min_length`` are skipped because they are not distinctive enough.
    """

    window: int = 80
    stride: int = 10
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 24

    def __post_init__(self):
        if not (1 <= self.q <= 8 and self.q <= self.min_length <= self.window):
            raise ValueError("q must be 1 to 8, and min_length between q and window")
        if not 1 <= self.stride <= self.window:
            raise ValueError("stride must be between 1 and window")
        if not 0 <= int(self.error_rate * self.window) < self.window // self.q:
            raise ValueError(
                "at this error rate a match may share no q-gram; choose a smaller q"
            )

    def edit_budget(self, length):
        """Return a window's maximum edit distance, capped so at least one q-gram stays intact."""
        return np.minimum(
            np.floor(self.error_rate * length).astype(int), length // self.q - 1
        )

    def shared_grams(self, length):
        """Return the q-gram lemma's lower bound on shared q-grams for a window of this length."""
        return length + 1 - self.q * (self.edit_budget(length) + 1)


def find_leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find all document passages that match an item in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based, end-exclusive character
    offsets into the original text) and ``edits`` (the edit distance of the best window).
    Overlapping window matches for the same item are merged into one passage.

    The benchmark is indexed and broadcast in blocks of about ``block_chars`` characters, and the
    corpus is scanned once per block. Texts are never truncated; null and empty texts in either
    input never match. Each row of ``docs`` is searched independently, even if its id is null or
    duplicated. Benchmark items are deduplicated, and other columns are ignored.
    """
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where("text != ''")
        .distinct()
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    indexes = (
        QGramIndex(items.where(block_id == i).collect(), rule)
        for i in range(num_blocks)
    )
    return reduce(
        DataFrame.unionByName,
        (_search_index(select_texts(docs), index) for index in indexes),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return a ``contaminated`` flag, matched ``item_ids`` and sorted ``passages`` per ``doc_id``.

    Rows with the same id are aggregated, and rows with a null id are dropped.
    """
    matches = find_leaked_passages(docs, benchmark, rule).groupBy("doc_id")
    matches = matches.agg(
        collect_set(struct("start", "end", "item_id", "edits")).alias("found")
    )
    passages = array_sort(coalesce("found", array()))
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(matches, "doc_id", "left").select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        array_sort(array_distinct(passages["item_id"])).alias("item_ids"),
        passages.alias("passages"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop contaminated documents, preserving all columns."""
    docs = deduplicate_by_id(docs)
    with Workspace(docs.sparkSession, "contaminated") as workspace:
        contaminated = workspace.keep(
            find_leaked_passages(docs, benchmark, rule).select("doc_id").distinct()
        )
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


class QGramIndex:
    """Index of the q-grams and sliding windows of a set of benchmark items.

    Item positions, such as those in ``places``, are offsets into the concatenated item texts.
    """

    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule):
        self.rule = rule
        self.item_ids = [item_id for item_id, _ in items]
        self.chars, offsets, *_ = normalize_texts([f"{text} " for _, text in items])
        lengths = np.diff(offsets) - 1
        valid_items = np.flatnonzero(lengths >= rule.min_length)
        item_starts = offsets[valid_items]
        lengths = lengths[valid_items]

        widths = np.minimum(lengths, rule.window)
        counts = -((widths - lengths) // rule.stride) + 1
        window_offsets = np.minimum(
            concat_ranges(0, counts) * rule.stride, np.repeat(lengths - widths, counts)
        )
        self.window_items = np.repeat(valid_items, counts)
        self.window_starts = np.repeat(item_starts, counts) + window_offsets
        self.window_widths = np.repeat(widths, counts)
        self.last_grams = self.window_starts + self.window_widths - rule.q

        item_pos = concat_ranges(item_starts, lengths - rule.q + 1)
        self.needed = np.ones(len(self.chars), np.int32)
        self.needed[item_pos] = np.repeat(
            rule.shared_grams(widths), lengths - rule.q + 1
        )
        self.grams = _encode_qgrams(self.chars, rule.q)
        self.slot_bits = min(len(item_pos).bit_length() + 4, 22)
        slots = self._slots(self.grams[item_pos])
        slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.slot_used = slot_sizes > 0
        self.slot_offsets = counts_to_offsets(slot_sizes).astype(np.int32)
        self.places = item_pos[np.argsort(slots)]

        # Bands start one step apart and are two steps wide, so every alignment fits within one band.
        self.step = int(rule.edit_budget(rule.window)) + 1

    def passages(
        self, text: NormalizedText
    ) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield the document index, item id, original span and edit distance of each passage."""
        matches = []
        for text_pos, item_pos in self._hits(text.chars):
            regions = self._regions(text_pos, item_pos, text.offsets)
            for offset in range(0, len(regions), _ALIGNMENT_BATCH_SIZE):
                matches += self._align(
                    text, *regions[offset : offset + _ALIGNMENT_BATCH_SIZE].T
                )
        merged = []
        for doc_idx, item_idx, start, end, edits in sorted(matches):
            if (
                merged
                and merged[-1][:2] == [doc_idx, item_idx]
                and start <= merged[-1][3]
            ):
                merged[-1][3:] = max(merged[-1][3], end), min(merged[-1][4], edits)
            else:
                merged.append([doc_idx, item_idx, start, end, edits])
        for doc_idx, item_idx, start, end, edits in merged:
            yield doc_idx, self.item_ids[item_idx], *text.original_span(
                doc_idx, start, end
            ), edits

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * GOLDEN_RATIO_64) >> (64 - self.slot_bits)).view(np.int64)

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of shared q-grams, in chunks overlapping by a match length."""
        grams = _encode_qgrams(chars, self.rule.q)
        slots = self._slots(grams)
        candidates = np.flatnonzero(self.slot_used.take(slots))
        slot_starts = self.slot_offsets[slots[candidates]]
        counts = self.slot_offsets[slots[candidates] + 1] - slot_starts
        for chunk in slice_by_size(counts, _HITS_AT_ONCE):
            overlap_end = candidates[chunk.stop - 1] + self.rule.window + self.step
            chunk = slice(chunk.start, np.searchsorted(candidates, overlap_end))
            text_pos = np.repeat(candidates[chunk], counts[chunk])
            item_pos = self.places[concat_ranges(slot_starts[chunk], counts[chunk])]
            is_match = grams[text_pos] == self.grams[item_pos]
            yield text_pos[is_match], item_pos[is_match]

    def _regions(
        self, text_pos: np.ndarray, item_pos: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (document index, window, minimum diagonal) rows for bands with enough q-gram hits."""
        num_chars, width = len(self.chars), 2 * self.step
        bands, diags = np.divmod(text_pos - item_pos + num_chars + self.step, self.step)
        keys = (bands * num_chars + item_pos) * width + diags
        keys = np.sort(np.concatenate((keys, keys - num_chars * width + self.step)))
        cells = keys // width

        # A hit can be the first in a qualifying window only if enough hits follow within that window.
        last_required = np.arange(len(cells)) + self.needed[cells % num_chars] - 1
        spans = cells.take(last_required, mode="clip") - cells
        seeds = np.flatnonzero(
            (last_required < len(cells)) & (spans <= self.rule.window - self.rule.q)
        )
        bands, item_pos = np.divmod(cells[seeds], num_chars)
        min_diags = (bands - 1) * self.step - num_chars
        doc_indices = (
            np.searchsorted(
                offsets, item_pos + min_diags + keys[seeds] % width, "right"
            )
            - 1
        )

        # Expand each seed hit to the windows containing it, skipping those the previous seed covered.
        stops = np.searchsorted(self.window_starts, item_pos, "right")
        prev_stops = np.where(changes(bands, doc_indices), 0, np.roll(stops, 1))
        starts = np.maximum(np.searchsorted(self.last_grams, item_pos), prev_stops)
        hits = np.repeat(np.arange(len(stops)), stops - starts)
        windows = concat_ranges(starts, stops - starts)
        hit_counts = np.searchsorted(
            cells, bands[hits] * num_chars + self.last_grams[windows], "right"
        )
        hit_counts -= np.searchsorted(
            cells, bands[hits] * num_chars + self.window_starts[windows]
        )
        regions = np.column_stack((doc_indices[hits], windows, min_diags[hits]))
        return regions[hit_counts >= self.needed[self.window_starts[windows]]]

    def _align(
        self,
        text: NormalizedText,
        doc_indices: np.ndarray,
        windows: np.ndarray,
        min_diags: np.ndarray,
    ) -> list[list[int]]:
        """Run banded semi-global alignment on each window and return matches within the edit budget.

        Each dynamic programming cell is encoded as ``edits * band width + starting diagonal``, with
        the diagonal relative to the band. All regions are processed together, one row at a time,
        and each is removed from the active set once it completes or exceeds its budget.
        """
        width = 2 * self.step
        starts = self.window_starts[windows]
        lengths = self.window_widths[windows]
        text_starts = text.offsets[doc_indices]
        text_ends = text.offsets[doc_indices + 1]
        origins = starts + min_diags
        cutoffs = (self.rule.edit_budget(lengths) + 1) * width

        def get_chars(regions: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
            positions = origins[regions] + offset
            in_bounds = (positions >= text_starts[regions]) & (
                positions < text_ends[regions]
            )
            return text.chars.take(positions, mode="clip") * in_bounds

        diags, active = np.arange(width, dtype=np.int32)[:, None], np.arange(
            len(windows)
        )
        cells, band, last_rows = (
            diags.repeat(len(active), axis=1),
            get_chars(active, diags),
            [],
        )
        for row in range(lengths.max()):
            window_chars = self.chars[starts[active] + row]
            prev_cells, cells = cells, cells + np.int32(width) * (band != window_chars)
            np.minimum(cells[:-1], prev_cells[1:] + width, out=cells[:-1])
            for shift in 1 << np.arange((self.step - 1).bit_length(), dtype=np.int32):
                np.minimum(
                    cells[shift:], cells[:-shift] + shift * width, out=cells[shift:]
                )
            in_budget, done = (
                cells.min(axis=0) < cutoffs[active],
                lengths[active] == row + 1,
            )
            last_rows.append((active[in_budget & done], cells[:, in_budget & done].T))
            active, cells, band = (
                a.compress(in_budget & ~done, axis=-1) for a in (active, cells, band)
            )
            band = np.vstack((band[1:], get_chars(active, row + width)))

        matched, cells = map(np.concatenate, zip(*last_rows))
        edits, start_diags = np.divmod(cells.min(axis=1), width)
        match_starts = np.maximum(origins[matched] + start_diags, text_starts[matched])
        match_ends = np.minimum(
            origins[matched] + lengths[matched] + cells.argmin(axis=1),
            text_ends[matched],
        )
        match_starts += text.chars[match_starts] == SPACE
        match_ends -= text.chars[match_ends - 1] == SPACE
        item_indices = self.window_items[windows[matched]]
        return np.column_stack(
            (doc_indices[matched], item_indices, match_starts, match_ends, edits)
        ).tolist()


def _encode_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Encode the q-gram at each position by packing its characters' low bytes into one integer."""
    padded = np.concatenate((chars.astype(np.uint8), np.zeros(8, np.uint8)))
    return sliding_window_view(padded, 8).view("<u8")[:-1, 0] & ((1 << 8 * q) - 1)


def _search_index(docs: DataFrame, index: QGramIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            if matches := list(
                broadcast_index.value.passages(
                    normalize_texts(batch["text"].to_pylist())
                )
            ):
                doc_indices, *columns = map(list, zip(*matches))
                yield pa.record_batch(
                    [batch["doc_id"].take(doc_indices), *columns],
                    schema=_PASSAGE_SCHEMA,
                )

    return docs.mapInArrow(search_partition, from_arrow_schema(_PASSAGE_SCHEMA))
