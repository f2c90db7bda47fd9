"""Remove near-duplicate lines across a corpus using an exact set-similarity join.

Each line is represented as a set of words. With every set sorted by ascending word frequency, two
similar sets must share a word within short prefixes (Xiao et al., 2008), so only lines with a common
prefix word are candidates. Length, position and bitmap filters prune most candidates, and the rest
are verified on their full sets.

1. Lines with identical sets are deduplicated by grouping; only the first occurrence enters the join.
2. A prefilter applies the filters within each word's posting list and keeps the entries that have a
   candidate match.
3. A line needs only one earlier match. It probes its posting lists in rounds of increasing size and
   stops at its first match, which avoids generating all pairs for a large group of variants. The
   final round covers all remaining entries.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.folders import Workspace
from orderloom.llm import arrays, records
from orderloom.llm.corpus import deduplicate_by_id, select_texts
from orderloom.llm.sets import (
    validate_percent,
    parity_bitmaps,
    set_digests,
    meets_jaccard_threshold,
)
from orderloom.operators.sizes import prevent_unsafe_broadcast

FREQUENCY_SKETCH_SIZE = 1 << 23

# Words more frequent than this skip the prefilter, which loads a whole posting list into one task.
HOT_TOKEN_THRESHOLD = 50_000

_FIRST_WAVE, _WAVE_GROWTH = 4, 16
_PAIR_BATCH_SIZE = 1 << 15
_SKETCH_SLICE_SIZE = 1 << 12
_LEVELS_PER_DOUBLING = 8

# A token packs a word's frequency level above its hash. The remaining bits are used to sort by line.
_HASH_BITS, _TOKEN_BITS = 44, 52

_LINE_KEY = ["doc_id", "line_no"]
_MATCH_KEY = ["match_doc_id", "match_line_no"]

# Bit flags in an entry's ``word``: the word occurs more than once, and the word is a hot token.
_RECURS, _CROWDED = 2, 1
_ENTRY_DTYPE = np.dtype(
    [(name, np.int32) for name in ("word", "size", "position", "line_no")]
    + [(name, np.int64) for name in ("doc_id", "low_bits", "high_bits")]
)
_ENTRY_SCHEMA = "word int, size int, position int, line_no int, doc_id long, low_bits long, high_bits long"


def deduplicate_lines(
    docs: DataFrame,
    percent: int = 80,
    rarity_cells: int = FREQUENCY_SKETCH_SIZE,
    crowded_count: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Remove lines whose word set has at least ``percent`` Jaccard similarity to an earlier line's.

    Returns one row per document with ``n_lines``, ``n_removed``, the ``removed`` lines (zero-based
    ``line_no``, plus the ``match_doc_id`` and ``match_line_no`` of one earlier match) and the
    remaining ``text``.

    Lines are ordered by ``doc_id`` and line number, and are compared with all earlier lines,
    including removed ones. Words are split on ASCII whitespace, and A to Z are lowercased. Lines
    without words are kept, and a null text counts as one empty line. Lines and texts have no length
    limit. Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest
    text. Other columns are ignored. ``rarity_cells`` (the frequency sketch size) and
    ``crowded_count`` (the hot token threshold) only affect performance.
    """
    docs = deduplicate_by_id(select_texts(docs))
    removals = _find_lines_to_remove(docs, percent, rarity_cells, crowded_count)
    removed = coalesce("removed", array())
    return docs.join(removals, "doc_id", "left").select(
        "doc_id",
        F.size(split("text", "\n")).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
        _remove_lines(col("text"), col("removed")).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, percent: int = 80, length_column: str | None = None
) -> DataFrame:
    """Remove the same lines as ``deduplicate_lines`` while preserving the input columns.

    Rows are first deduplicated with ``deduplicate_by_id``. Documents that lose all their words are
    dropped. Documents with no removed lines are unchanged, even if their text is null. For the rest,
    ``length_column``, if given, is set to the remaining character count.
    """
    docs = deduplicate_by_id(docs)
    removals = _find_lines_to_remove(
        select_texts(docs), percent, FREQUENCY_SKETCH_SIZE, HOT_TOKEN_THRESHOLD
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    cleaned_row = col("row").withField(
        "text", _remove_lines(col("row.text"), col("removed"))
    )
    is_unchanged = col("removed").isNull()
    row = col("row")
    cleaned_docs = joined.withColumn("row", cleaned_row).where(
        is_unchanged | row["text"].rlike(r"\S")
    )
    if length_column:
        length = F.length(row["text"]).cast(docs.schema[length_column].dataType)
        row_with_length = row.withField(length_column, length)
        cleaned_docs = cleaned_docs.withColumn(
            "row", when(is_unchanged, row).otherwise(row_with_length)
        )
    return cleaned_docs.select("row.*")


def _find_lines_to_remove(
    docs: DataFrame, percent: int, rarity_cells: int, crowded_count: int
) -> DataFrame:
    """Return the ``removed`` array for each document that has duplicate lines."""
    validate_percent(percent)
    with Workspace(docs.sparkSession, "lines") as workspace:
        frequency_sketch = docs.sparkSession.sparkContext.broadcast(
            _build_frequency_sketch(docs, rarity_cells, workspace)
        )
        lines = workspace.store(
            _compute_signatures(docs, frequency_sketch, percent, crowded_count)
        )
        exact_duplicates = workspace.store(_find_exact_duplicates(lines, workspace))
        total_entries = (
            lines.agg(F.sum(col("size") * (1 - percent / 100) + 1)).first()[0] or 0
        )
        entries = workspace.store(
            _screen(
                lines.join(exact_duplicates, _LINE_KEY, "left_anti"),
                total_entries,
                percent,
            )
        )
        token_sets = workspace.store(
            _get_candidate_token_sets(docs, entries, frequency_sketch)
        )
        matches = reduce(
            DataFrame.unionByName,
            _match_in_rounds(entries, token_sets, percent, workspace),
            exact_duplicates,
        )
        removed = sort_array(collect_list(struct("line_no", *_MATCH_KEY)))
        return prevent_unsafe_broadcast(
            workspace.keep(matches.groupBy("doc_id").agg(removed.alias("removed")))
        )


def _remove_lines(text: Column, removed: Column) -> Column:
    """Remove the given lines from the text, in time linear in its line count."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), removed["line_no"]
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Wrap the lines in a one-element array so the text is split once instead of once per line.
    cleaned_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(removed.isNull(), text).otherwise(cleaned_text)


def _word_hashes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = arrays.flatten_bytes(strings)
    words = arrays.find_word_spans(content, offsets)
    hashes = arrays.SpanHasher(arrays.lower_ascii(content))(words.starts, words.ends)
    return hashes >> (64 - _HASH_BITS), words.offsets


def _quantize_count(count):
    return np.minimum(np.ceil(_LEVELS_PER_DOUBLING * np.log2(count + 1)), 255).astype(
        np.uint8
    )


def _build_frequency_sketch(
    docs: DataFrame, num_cells: int, workspace: Workspace
) -> np.ndarray:
    """Build a fixed-size hash table of log-scaled word counts over the whole corpus.

    Hash collisions overestimate word frequencies. This can lengthen the posting lists but does not
    change the join result, which is the same for any globally consistent token order.
    """
    num_cells = 1 << math.ceil(math.log2(max(num_cells, _SKETCH_SLICE_SIZE)))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.uint32)
        for batch in arrays.split_text_batches(batches):
            np.add.at(
                counts,
                _word_hashes(batch["text"])[0].view(np.int64) & (num_cells - 1),
                np.uint32(1),
            )
        cell_indices = np.flatnonzero(counts > 0).astype(np.int32)
        offsets = np.searchsorted(
            cell_indices, np.arange(0, num_cells + 1, _SKETCH_SLICE_SIZE)
        )
        yield pa.record_batch(
            {
                "slice": np.arange(len(offsets) - 1),
                "cells": arrays.to_binary_array(cell_indices, offsets),
                "counts": arrays.to_binary_array(counts[cell_indices], offsets),
            }
        ).filter(np.diff(offsets) > 0)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        seen_slices = set()
        for batch in batches:
            cell_indices, batch_counts = (
                arrays.flatten_bytes(batch[name])[0] for name in ("cells", "counts")
            )
            np.add.at(
                counts,
                cell_indices.view(np.int32),
                batch_counts.view(np.uint32).astype(np.int64),
            )
            seen_slices.update(batch["slice"].to_pylist())
        if slice_ids := sorted(seen_slices):
            levels = _quantize_count(counts.reshape(-1, _SKETCH_SLICE_SIZE)[slice_ids])
            yield pa.record_batch(
                {"slice": slice_ids, "levels": [row.tobytes() for row in levels]}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "slice long, cells binary, counts binary"
    )
    merged_slices = partial_counts.repartition("slice").mapInArrow(
        merge_counts, "slice long, levels binary"
    )
    levels = np.zeros((num_cells // _SKETCH_SLICE_SIZE, _SKETCH_SLICE_SIZE), np.uint8)
    for slice_id, content in workspace.store(merged_slices).collect():
        levels[slice_id] = np.frombuffer(content, np.uint8)
    return levels.ravel()


def _token_sets(lines: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct tokens in ascending frequency order, and their offsets."""
    keys, offsets = _word_hashes(lines)
    keys |= (
        levels.take(keys.view(np.int64) & (len(levels) - 1)).astype(np.uint64)
        << _HASH_BITS
    )
    keys |= np.repeat(
        np.arange(len(lines), dtype=np.uint64) << _TOKEN_BITS, np.diff(offsets)
    )
    for chunk in np.split(keys, offsets[:: 1 << (64 - _TOKEN_BITS)]):
        chunk.sort()
    distinct = arrays.changes(keys)
    distinct[offsets[offsets < len(keys)]] = True
    distinct = np.flatnonzero(distinct)
    return keys[distinct] & ((1 << _TOKEN_BITS) - 1), np.searchsorted(distinct, offsets)


def _prefix_length(size: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """Return the prefix length that must contain a shared token at the given overlap fraction."""
    return np.minimum(size, size * (denominator - numerator) // denominator + 1)


def _compute_signatures(
    docs: DataFrame, frequency_sketch: Broadcast, percent: int, crowded_count: int
) -> DataFrame:
    """Compute a compact signature for each non-blank line, with all the fields the filters need."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            line_counts = pc.list_value_length(lines).to_numpy()
            tokens, offsets = _token_sets(lines.flatten(), frequency_sketch.value)
            sizes = np.diff(offsets)
            prefix_lengths = _prefix_length(sizes, percent, 100)
            prefixes = tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
            levels = prefixes >> _HASH_BITS
            words = (prefixes << 2).astype(np.int32)
            words[levels > _quantize_count(1)] |= _RECURS
            words[levels > _quantize_count(crowded_count)] |= _CROWDED
            low_bits, high_bits = parity_bitmaps(tokens, offsets, 128).view(np.int64).T
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), line_counts),
                    "line_no": arrays.concat_ranges(0, line_counts).astype(np.int32),
                    "digest": set_digests(tokens, offsets),
                    "size": sizes,
                    "low_bits": low_bits,
                    "high_bits": high_bits,
                    "prefix": arrays.to_binary_array(
                        words, arrays.counts_to_offsets(prefix_lengths)
                    ),
                }
            ).filter(sizes > 0)

    return docs.mapInArrow(
        compute_batch_signatures,
        "doc_id long, line_no int, digest binary, size long, low_bits long, high_bits long, "
        "prefix binary",
    )


def _find_exact_duplicates(lines: DataFrame, workspace: Workspace) -> DataFrame:
    first_occurrence = F.min(struct(*_LINE_KEY)).alias("first")
    duplicate_groups = (
        lines.groupBy("digest")
        .agg(first_occurrence, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lines.join(workspace.store(duplicate_groups), "digest").where(
        struct(*_LINE_KEY) > col("first")
    )
    return duplicates.select(*_LINE_KEY, "first.*").toDF(*_LINE_KEY, *_MATCH_KEY)


def _screen(lines: DataFrame, total_entries: int, percent: int) -> DataFrame:
    """Build one index entry per line and prefix word, pruning entries with no candidate match."""
    num_buckets = records.bucket_count(lines, total_entries)

    def build_entries(batch: pa.RecordBatch) -> np.ndarray:
        content, offsets = arrays.flatten_bytes(batch["prefix"])
        prefix_lengths = np.diff(offsets) // _ENTRY_DTYPE["word"].itemsize
        entries = np.zeros(len(batch), _ENTRY_DTYPE)
        for field in (*_LINE_KEY, "size", "low_bits", "high_bits"):
            entries[field] = batch[field].to_numpy()
        entries = np.repeat(entries, prefix_lengths)
        entries["word"], entries["position"] = content.view(
            np.int32
        ), arrays.concat_ranges(0, prefix_lengths)
        return entries.take(np.flatnonzero(entries["word"] & _RECURS))

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in records.coalesce_arrays(map(build_entries, batches)):
            salt = (entries["word"] & _CROWDED) * (
                entries["doc_id"] ^ entries["low_bits"]
            )
            yield records.pack_records(
                entries,
                arrays.mix64((entries["word"] ^ salt).view(np.uint64)),
                num_buckets,
            )

    def filter_bucket(packed_entries: pa.Table) -> pa.Table:
        entries = records.unpack_records(packed_entries, _ENTRY_DTYPE)
        return records.to_arrow_table(
            entries.take(_candidate_entry_mask(entries, percent)), *_ENTRY_DTYPE.names
        )

    packed_entries = lines.drop("digest").mapInArrow(
        partition_entries, records.PACKED_SCHEMA
    )
    return packed_entries.groupBy("bucket").applyInArrow(filter_bucket, _ENTRY_SCHEMA)


def _candidate_entry_mask(entries: np.ndarray, percent: int) -> np.ndarray:
    """Return the indices of entries that are hot or pass all filters with another of the same word."""
    keys = (entries["word"].astype(np.int64) << 32) | entries["size"]
    order = np.argsort(keys)
    keys, positions = keys[order], entries["position"][order]
    low, high = (
        entries[name][order].view(np.uint64) for name in ("low_bits", "high_bits")
    )
    sizes = keys & 0xFFFFFFFF
    is_candidate = ((keys >> 32) & _CROWDED).astype(bool)
    suffix_lengths = sizes - positions

    def mark_candidates(
        probes: np.ndarray, targets: np.ndarray, max_neighbors: int
    ) -> None:
        starts = np.searchsorted(targets, probes, "right")
        max_keys = keys[probes] + sizes[probes] * (100 - percent) // percent
        counts = np.minimum(
            np.searchsorted(keys[targets], max_keys, "right") - starts, max_neighbors
        )
        for chunk in arrays.slice_by_size(counts, _PAIR_BATCH_SIZE):
            a = np.repeat(probes[chunk], counts[chunk])
            b = targets[arrays.concat_ranges(starts[chunk], counts[chunk])]
            total_sizes = sizes[a] + sizes[b]
            hamming_distances = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(
                high[a] ^ high[b]
            )
            max_overlap = np.minimum(
                np.minimum(suffix_lengths[a], suffix_lengths[b]),
                (total_sizes - hamming_distances) >> 1,
            )
            passes_filters = meets_jaccard_threshold(max_overlap, total_sizes, percent)
            is_candidate[a[passes_filters]] = is_candidate[b[passes_filters]] = True

    # Each entry probes only sets at least as large in its posting list, so a shorter prefix suffices.
    # The closest sizes are probed first, and pairs where both are already candidates can be skipped.
    probes = np.flatnonzero(
        ~is_candidate & (positions < _prefix_length(sizes, 2 * percent, 100 + percent))
    )
    for max_neighbors in (1, _WAVE_GROWTH, len(keys)):
        already_marked = is_candidate[probes]
        mark_candidates(probes[~already_marked], np.arange(len(keys)), max_neighbors)
        mark_candidates(
            probes[already_marked], np.flatnonzero(~is_candidate), max_neighbors
        )
    return order[is_candidate]


def _get_candidate_token_sets(
    docs: DataFrame, entries: DataFrame, frequency_sketch: Broadcast
) -> DataFrame:
    """Return the ``tokens`` of each line that appears in ``entries``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            line_nos, offsets = arrays.flatten_lists(batch["line_nos"])
            row_indices = arrays.offsets_to_parent_indices(offsets)
            candidate_lines = lines.values.take(
                lines.offsets.to_numpy()[row_indices] + line_nos
            )
            tokens, offsets = _token_sets(candidate_lines, frequency_sketch.value)
            token_sets = arrays.to_list_array(tokens.view(np.int64), offsets)
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), line_nos, token_sets],
                [*_LINE_KEY, "tokens"],
            )

    candidate_line_nos = entries.groupBy("doc_id").agg(
        collect_set("line_no").alias("line_nos")
    )
    schema = "doc_id long, line_no int, tokens array<long>"
    return docs.join(candidate_line_nos, "doc_id").mapInArrow(tokenize, schema)


def _match_in_rounds(
    entries: DataFrame, token_sets: DataFrame, percent: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield the lines that match an earlier line, one DataFrame per round.

    Hashing the line key gives each entry a pseudo-random rank in its posting list, avoiding a sort.
    """
    posting_counts = workspace.store(
        entries.groupBy("word").agg(F.count("*").alias("listed"))
    )
    max_postings = posting_counts.agg(F.max("listed")).first()[0] or 0
    hash_rank = col("listed") * (pmod(xxhash64(*_LINE_KEY), lit(1 << 40)) / (1 << 40))
    entries = workspace.store(
        entries.join(posting_counts.where("listed > 1"), "word").withColumn(
            "turn", hash_rank
        )
    )
    probes = entries
    rank_start = 0
    rank_end = _FIRST_WAVE
    while rank_start < max_postings:
        targets = entries.where((col("turn") >= rank_start) & (col("turn") < rank_end))
        candidates = _find_candidate_pairs(
            probes.where(col("listed") > rank_start), targets, percent
        )
        matched = workspace.store(_verify_candidates(candidates, token_sets, percent))
        yield matched
        probes = probes.join(matched, _LINE_KEY, "left_anti")
        rank_start = rank_end
        rank_end = rank_end * _WAVE_GROWTH


def _find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, percent: int
) -> DataFrame:
    """Return the (line, earlier line) pairs that pass the filters.

    The overlap of two lines is bounded by the shorter of their suffixes, starting at the first
    shared token. This positional bound subsumes the length filter.
    """
    total_size = expr("bigint(a.size) + b.size")
    hamming_distance = expr(
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    min_suffix_length = expr("least(a.size - a.position, b.size - b.position)")
    passes_filters = meets_jaccard_threshold(
        least(min_suffix_length, shiftright(total_size - hamming_distance, 1)),
        total_size,
        percent,
    )
    is_earlier = expr(
        "b.doc_id < a.doc_id OR (b.doc_id = a.doc_id AND b.line_no < a.line_no)"
    )
    pairs = (
        probes.alias("a")
        .join(targets.alias("b"), "word")
        .where(is_earlier & passes_filters)
    )
    pairs = pairs.select("a.doc_id", "a.line_no", "b.doc_id", "b.line_no")
    return pairs.toDF(*_LINE_KEY, *_MATCH_KEY).distinct()


def _verify_candidates(
    candidates: DataFrame, token_sets: DataFrame, percent: int
) -> DataFrame:
    """Verify candidate pairs on their full token sets and return the earliest match for each line."""
    pairs = candidates.join(token_sets, _LINE_KEY).join(
        token_sets.toDF(*_MATCH_KEY, "match_tokens"), _MATCH_KEY
    )
    overlap = F.size(array_intersect("tokens", "match_tokens")).cast("long")
    total_size = F.size("tokens").cast("long") + F.size("match_tokens")
    matches = pairs.where(
        meets_jaccard_threshold(overlap, total_size, percent)
    ).groupBy(*_LINE_KEY)
    return matches.agg(F.min(struct(*_MATCH_KEY)).alias("match")).select(
        *_LINE_KEY, "match.*"
    )
