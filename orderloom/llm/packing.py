"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

The algorithm (Krell et al., 2021) plans on the histogram of piece lengths rather than on individual
pieces, so the plan's size depends on the sequence length and not on the corpus. Each piece is then
assigned to a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    xxhash64,
)

from orderloom.folders import Workspace
from orderloom.llm.arrays import to_binary_array, concat_ranges, split_text_batches
from orderloom.llm.corpus import select_deduplicated_texts
from orderloom.llm.tokens import TOKEN_ID_DTYPE, broadcast_tokenizer, worker_encoder
from orderloom.operators.sizes import get_shuffle_partitions

# Frequent lengths are salted into parts for ranking, sized to give about this many per shuffle partition.
_PARTS_PER_PARTITION = 16


class SlotRange(NamedTuple):
    """Maps ``count`` pieces of one length, in rank order, to consecutive sequences at ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Run ``cut_pieces`` then ``place_pieces``, returning each piece with its token ids and slot."""
    return place_pieces(cut_pieces(docs, tokenizer_path, end_id, capacity), capacity)


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    A null or empty text yields one piece containing only ``end_id``; long texts are never truncated.
    Rows with a null id are dropped, and rows are deduplicated by id, keeping the greatest text.
    Other columns are ignored, and empty input yields no pieces.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids, offsets = worker_encoder(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            token_counts = np.diff(offsets)
            piece_counts = _ceil_div(token_counts, capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            piece_offsets = np.append(offsets[rows] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": token_counts[rows],
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_deduplicated_texts(docs).mapInArrow(tokenize_and_split, schema)


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered consecutively from 0 and filled contiguously from offset 0. Pieces of
    equal length are ranked by key hash, then by key, so placement is deterministic across retries.
    """
    spark = pieces.sparkSession
    with Workspace(spark, "pieces") as workspace:
        pieces = workspace.keep(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _create_broadcast_table(
        spark, SlotRange._fields, plan_slots(histogram, capacity)
    )
    slot_index = col("rank") - col("first_rank")
    return (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .where((slot_index >= 0) & (slot_index < col("count")))
        .select(
            "piece.*",
            (col("first_sequence") + slot_index).alias("sequence_id"),
            "offset",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Assign slots in descending length order, always extending the shortest pattern.

    A pattern represents consecutive sequences with the same piece lengths. It splits in two if only
    some of them get a piece. When a length fits no pattern, just enough sequences are added for its
    remaining pieces. There are at most ``2 * capacity`` patterns, of at most ``capacity`` slots each.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} ids")
    slots, patterns, num_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        next_rank = 0
        while remaining := histogram[length] - next_rank:
            if patterns and patterns[0][0] + length <= capacity:
                offset, first_sequence, count = heapq.heappop(patterns)
            else:
                offset = 0
                first_sequence = num_sequences
                count = _ceil_div(remaining, capacity // length)
                num_sequences += count
            num_assigned = min(count, remaining)
            slots.append(
                SlotRange(length, next_rank, num_assigned, first_sequence, offset)
            )
            heapq.heappush(patterns, (offset + length, first_sequence, num_assigned))
            if num_assigned < count:
                heapq.heappush(
                    patterns,
                    (offset, first_sequence + num_assigned, count - num_assigned),
                )
            next_rank += num_assigned
    return slots


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and its source documents."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequence_tokens = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(sequence_tokens, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    part_size = 1 + sum(histogram.values()) // (
        _PARTS_PER_PARTITION * get_shuffle_partitions(pieces)
    )
    part_counts = [
        (length, _ceil_div(count, part_size)) for length, count in histogram.items()
    ]
    salted = (
        pieces.select("length", struct("*").alias("piece"))
        .join(
            _create_broadcast_table(spark, ("length", "parts"), part_counts), "length"
        )
        .withColumn("part", pmod(xxhash64("piece.doc_id", "piece.start"), col("parts")))
    )
    base_ranks, running_counts = [], Counter()
    for length, part, count in sorted(
        salted.groupBy("length", "part").count().collect()
    ):
        base_ranks.append((length, part, running_counts[length]))
        running_counts[length] += count
    part_window = Window.partitionBy("length", "part").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = col("base") + row_number().over(part_window) - 1
    joined = salted.join(
        _create_broadcast_table(spark, ("length", "part", "base"), base_ranks),
        ["length", "part"],
    )
    return joined.select("length", "piece", rank.alias("rank"))


def _create_broadcast_table(
    spark: SparkSession, names: tuple[str, ...], rows: list[tuple]
) -> DataFrame:
    """Create an integer lookup table to broadcast. Capacity and partition count bound its size."""
    columns = np.array(rows, np.int64).reshape(len(rows), len(names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(names, columns)))))


def _ceil_div(dividend, divisor):
    return -(-dividend // divisor)
