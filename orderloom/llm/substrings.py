"""Deduplicate passages across documents by compacting a de Bruijn graph of word windows.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a
text is a walk along these edges. A node is a junction if walks branch, merge, start or end there.
The paths between junctions (unitigs) don't branch, so a text that contains one window of a unitig
contains all of it. It is therefore enough to compare whole unitigs instead of individual windows.

1. A prefilter finds candidate runs of text whose windows may occur in another document. Only these
   runs are added to the graph, after deduplication.
2. Grouping by node finds the junctions, which are joined to the walks to split them into unitigs.
3. Each unitig's source text is digested, so matches don't rely on the hashes from earlier steps.
   The first document with each digest keeps the passage.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, octet_length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.folders import Workspace
from orderloom.llm import arrays, records
from orderloom.llm.corpus import select_deduplicated_texts
from orderloom.operators.sizes import prevent_unsafe_broadcast

WINDOW_WORDS = 13

_ASSUMED_WORD_BYTES = 5
_ANCHOR_DTYPE = np.dtype(
    [("hash", "u8"), ("doc_id", "i8"), ("start", "i4"), ("end", "i4")]
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PATH_SCHEMA = pa.schema([("doc_id", pa.int64()), *_SPAN_TYPE, ("digest", pa.binary())])
_CANDIDATE_RUN_SCHEMA = _PATH_SCHEMA.append(pa.field("text", pa.binary()))
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "n_words", "n_removed"), pa.int64()),
        "spans": pa.list_(_SPAN_TYPE),
        "text": pa.string(),
    }
)


def find_repeated_paths(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Find paths of at least ``k`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``end`` (0-based word indices, end exclusive), plus the earlier
    occurrence's ``source_doc_id`` and ``source_start``. Consecutive paths overlap by one node.
    """
    return _find_repeated_paths(select_deduplicated_texts(docs), k)


def remove_repeated_passages(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a ``k``-word window that also occurs in a document with a smaller id.

    Returns each document's ``n_words``, ``n_removed``, removed word ``spans`` and remaining
    ``text``, which preserves the whitespace after each retained word.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within one document are ignored. Texts may be any length;
    nothing is removed from null texts or those under ``k`` words. Rows with a null id are dropped,
    and rows are deduplicated by id, keeping the greatest text. Other columns are ignored.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            content, offsets = arrays.flatten_bytes(batch["text"])
            words = arrays.find_word_spans(content, offsets)
            removed = _merge_spans(batch["spans"], words.offsets)
            rows = arrays.offsets_to_parent_indices(removed.offsets)
            delete_starts = words.starts[removed.starts]
            next_word_starts = np.append(words.starts, len(content))[removed.ends]
            delete_lengths = (
                np.minimum(next_word_starts, offsets[rows + 1]) - delete_starts
            )
            cleaned = np.delete(
                content, arrays.concat_ranges(delete_starts, delete_lengths)
            )
            cleaned_offsets = (
                offsets - arrays.counts_to_offsets(delete_lengths)[removed.offsets]
            )
            spans = [
                positions - words.offsets[rows]
                for positions in (removed.starts, removed.ends)
            ]
            columns = [
                batch["doc_id"],
                np.diff(words.offsets),
                np.diff(
                    arrays.counts_to_offsets(removed.ends - removed.starts)[
                        removed.offsets
                    ]
                ),
                arrays.to_list_array(
                    pa.StructArray.from_arrays(spans, type=_SPAN_TYPE), removed.offsets
                ),
                arrays.to_binary_array(cleaned, cleaned_offsets).view(pa.string()),
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)

    docs = select_deduplicated_texts(docs)
    spans = prevent_unsafe_broadcast(
        _find_repeated_paths(docs, k).groupBy("doc_id").agg(_collect_spans())
    )
    docs_with_spans = docs.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return docs_with_spans.mapInArrow(remove_spans, from_arrow_schema(_RESULT_SCHEMA))


def _find_repeated_paths(docs: DataFrame, k: int) -> DataFrame:
    if k < 2:
        raise ValueError("a window needs at least two words")
    with Workspace(docs.sparkSession, "substrings") as workspace:
        candidate_spans = workspace.store(
            _find_candidate_spans(docs, k).groupBy("doc_id").agg(_collect_spans())
        )
        candidate_runs = workspace.store(
            _extract_candidate_runs(docs.join(candidate_spans, "doc_id"), k)
        )
        duplicate_runs = workspace.store(
            _find_exact_duplicates(candidate_runs, workspace)
        )
        walks = workspace.store(
            candidate_runs.join(duplicate_runs, ["doc_id", "start"], "left_anti")
        )

        visits = _node_visits(walks, k)
        nodes = visits.groupBy("node").agg(
            (F.min("passage") != F.max("passage")).alias("branches")
        )
        junctions = workspace.store(nodes.where("branches").select("node"))
        split_points = visits.join(junctions, "node", "left_semi").groupBy(
            "doc_id", "start"
        )
        split_points = split_points.agg(collect_list("step").alias("cuts"))
        walks_with_splits = walks.join(split_points, ["doc_id", "start"], "left")
        unitigs = workspace.store(
            _split_into_unitigs(
                walks_with_splits.withColumn("cuts", coalesce("cuts", array())), k
            )
        )
        return workspace.keep(
            duplicate_runs.unionByName(_find_exact_duplicates(unitigs, workspace))
        )


def _collect_spans() -> Column:
    """Collect a document's spans into a list, whose size is bounded by the document's word count."""
    return collect_list(struct("start", "end")).alias("spans")


def _merge_spans(spans: pa.ListArray, offsets: np.ndarray) -> arrays.Spans:
    """Merge each text's overlapping or adjacent spans, returning batch-relative positions."""
    base_offsets = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    start_counts, end_counts = (
        np.bincount(base_offsets + positions.to_numpy(), minlength=offsets[-1] + 1)
        for positions in spans.flatten().flatten()
    )
    return arrays.find_true_runs(np.cumsum(start_counts - end_counts)[:-1] > 0, offsets)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = arrays.flatten_bytes(texts)
    words = arrays.find_word_spans(content, offsets)
    return arrays.SpanHasher(content)(words.starts, words.ends), words.offsets


def _find_candidate_spans(docs: DataFrame, k: int) -> DataFrame:
    """Find spans of window start positions that cover every window shared by two documents.

    A window's anchor (minimizer) is the minimum hash of its half-length n-grams. Equal windows have
    equal anchors, and adjacent windows usually do, so only one record per anchor change is shuffled.
    """
    ngram_size = (k + 1) // 2
    ngrams_per_window = k - ngram_size + 1
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = records.bucket_count(
        docs, 2 * text_bytes // (_ASSUMED_WORD_BYTES * (ngrams_per_window + 1))
    )

    def compute_anchors(batch: pa.RecordBatch) -> np.ndarray:
        word_hashes, offsets = _word_hashes(batch["text"])
        positions = np.arange(max(len(word_hashes) - ngram_size + 1, 0))
        min_hashes = arrays.SpanHasher(word_hashes)(positions, positions + ngram_size)
        for _ in range(ngrams_per_window - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        counts = np.maximum(np.diff(offsets) - k + 1, 0)
        rows = np.repeat(np.arange(len(batch)), counts)
        starts = arrays.concat_ranges(offsets[:-1], counts)
        run_starts = np.flatnonzero(arrays.changes(min_hashes[starts], rows))
        anchors = np.empty(len(run_starts), _ANCHOR_DTYPE)
        anchors["hash"] = min_hashes[starts[run_starts]]
        anchors["doc_id"] = batch["doc_id"].to_numpy()[rows[run_starts]]
        anchors["start"] = starts[run_starts] - offsets[rows[run_starts]]
        anchors["end"] = anchors["start"] + np.diff(run_starts, append=len(starts))
        return anchors

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Send two records per anchor to its hash bucket and salt the rest, which are known duplicates."""
        for anchors in records.coalesce_arrays(
            map(compute_anchors, arrays.split_text_batches(batches))
        ):
            order = np.argsort(anchors["hash"])
            hashes = anchors["hash"][order]
            salted_indices = order[2:][hashes[2:] == hashes[:-2]]
            bucket_keys = anchors["hash"].copy()
            bucket_keys[salted_indices] += salted_indices.astype(np.uint64)
            anchors["hash"][salted_indices] = 0
            yield records.pack_records(anchors, arrays.mix64(bucket_keys), num_buckets)

    def find_shared_anchors(packed: pa.Table) -> pa.Table:
        anchors = records.unpack_records(packed, _ANCHOR_DTYPE)
        _, inverse, counts = np.unique(
            anchors["hash"], return_inverse=True, return_counts=True
        )
        shared_indices = np.flatnonzero((counts[inverse] > 1) | (anchors["hash"] == 0))
        return records.to_arrow_table(
            anchors.take(shared_indices), "doc_id", "start", "end"
        )

    packed_anchors = docs.mapInArrow(partition_anchors, records.PACKED_SCHEMA)
    return packed_anchors.groupBy("bucket").applyInArrow(
        find_shared_anchors, "doc_id long, start int, end int"
    )


def _digest(words: bytes) -> bytes:
    return blake2b(words, digest_size=16).digest()


def _extract_candidate_runs(candidate_docs: DataFrame, k: int) -> DataFrame:
    """Extract maximal runs of candidate windows, with whitespace normalized to single spaces."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            content, offsets = arrays.flatten_bytes(batch["text"])
            words, raw = arrays.find_word_spans(content, offsets), content.tobytes()
            starts, ends, run_offsets = _merge_spans(batch["spans"], words.offsets)
            rows = arrays.offsets_to_parent_indices(run_offsets)
            ends = ends + k - 1
            byte_ranges = zip(
                words.starts[starts].tolist(), words.ends[ends - 1].tolist()
            )
            texts = [b" ".join(raw[start:end].split()) for start, end in byte_ranges]
            base_offsets = words.offsets[rows]
            digests = list(map(_digest, texts))
            columns = [
                batch["doc_id"].take(rows),
                starts - base_offsets,
                ends - base_offsets,
                digests,
                texts,
            ]
            yield pa.record_batch(columns, schema=_CANDIDATE_RUN_SCHEMA)

    return candidate_docs.mapInArrow(
        extract_runs, from_arrow_schema(_CANDIDATE_RUN_SCHEMA)
    )


def _node_visits(walks: DataFrame, k: int) -> DataFrame:
    """Return one row per ``step`` of each walk, with the hash of the visited ``node``.

    ``passage`` is a hash of the incoming and outgoing edges, or 0 at either end of the walk.
    """

    def explode_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            word_hashes, offsets = _word_hashes(batch["text"])
            hasher = arrays.SpanHasher(word_hashes)
            counts = np.diff(offsets) - k + 2
            positions = arrays.concat_ranges(offsets[:-1], counts)
            steps = arrays.concat_ranges(0, counts)
            is_interior = (steps > 0) & (steps < np.repeat(counts - 1, counts))
            edge_pair_hashes = np.zeros(len(positions), np.uint64)
            edge_pair_hashes[is_interior] = hasher(
                positions[is_interior] - 1, positions[is_interior] + k
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                    "start": np.repeat(batch["start"].to_numpy(), counts),
                    "step": steps,
                    "node": hasher(positions, positions + k - 1).view(np.int64),
                    "passage": edge_pair_hashes.view(np.int64),
                }
            )

    return walks.mapInArrow(
        explode_walks, "doc_id long, start long, step long, node long, passage long"
    )


def _split_into_unitigs(walks: DataFrame, k: int) -> DataFrame:
    """Split each walk at the steps in ``cuts`` and compute a digest of each unitig's text."""

    def split_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            content, offsets = arrays.flatten_bytes(batch["text"])
            words, raw = arrays.find_word_spans(content, offsets), content.tobytes()
            steps, step_offsets = arrays.flatten_lists(batch["cuts"])
            junctions = (
                steps + words.offsets[arrays.offsets_to_parent_indices(step_offsets)]
            )
            first_nodes = words.offsets[:-1]
            last_nodes = words.offsets[1:] - k + 1
            starts = np.setdiff1d(np.append(junctions, first_nodes), last_nodes)
            ends = np.setdiff1d(np.append(junctions, last_nodes), first_nodes) + k - 1
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            byte_ranges = zip(
                words.starts[starts].tolist(), words.ends[ends - 1].tolist()
            )
            digests = [_digest(raw[start:end]) for start, end in byte_ranges]
            shifts = (batch["start"].to_numpy() - first_nodes)[rows]
            columns = [
                batch["doc_id"].take(rows),
                starts + shifts,
                ends + shifts,
                digests,
            ]
            yield pa.record_batch(columns, schema=_PATH_SCHEMA)

    return walks.mapInArrow(split_walks, from_arrow_schema(_PATH_SCHEMA))


def _find_exact_duplicates(paths: DataFrame, workspace: Workspace) -> DataFrame:
    """Return paths that duplicate a path in an earlier document, each with its first occurrence."""
    source = F.min(struct("doc_id", "start")).alias("source")
    sources = paths.groupBy("digest").agg(source, F.max("doc_id").alias("last_doc_id"))
    shared_digests = workspace.store(sources.where("source.doc_id < last_doc_id"))
    duplicates = paths.join(shared_digests, "digest").where("source.doc_id < doc_id")
    return duplicates.selectExpr(
        "doc_id",
        "start",
        "end",
        "source.doc_id AS source_doc_id",
        "source.start AS source_start",
    )
