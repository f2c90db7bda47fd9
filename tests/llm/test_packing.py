import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_slots,
)
from orderloom.llm.tokens import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, random_words, table
from tests.support import largest_partition_share, sql_settings


def planned_sequences(histogram: dict[int, int], capacity: int) -> list[list[int]]:
    sequences = defaultdict(list)
    ranks = defaultdict(int)
    for length, first_rank, count, first_sequence, offset in plan_slots(
        histogram, capacity
    ):
        assert first_rank == ranks[length]
        ranks[length] += count
        for sequence_id in range(first_sequence, first_sequence + count):
            assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
            sequences[sequence_id].append(length)
    assert ranks == histogram and sorted(sequences) == list(range(len(sequences)))
    return [sequences[sequence_id] for sequence_id in sorted(sequences)]


@given(st.dictionaries(st.integers(1, 16), st.integers(1, 9)))
def test_plan_matches_sequential_packing(histogram):
    sequences = []
    for length in sorted(histogram, reverse=True):
        for remaining in range(histogram[length], 0, -1):
            if not sequences or min(map(sum, sequences)) + length > 16:
                sequences += [[] for _ in range(-(-remaining // (16 // length)))]
            min(sequences, key=sum).append(length)
    assert planned_sequences(histogram, 16) == sequences


def test_plan_size_does_not_grow_with_piece_counts():
    assert len(plan_slots({1024: 10**12, 700: 10**11, 300: 10**12}, 1024)) < 10
    with pytest.raises(ValueError, match="1 to 8 ids"):
        plan_slots({9: 1}, 8)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = {
        doc_id: " ".join(random_words(rng, rng.choice([3, rng.randrange(90)])))
        for doc_id in range(10, 300)
    }
    packed_df = pack_documents(
        table(spark, [*EDGE_CASE_ROWS, *texts.items()]),
        tokenizer_path,
        end_id=0,
        capacity=64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 9, capacity=64).collect()
    }
    ids_by_doc = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert len(ids) == 64 and set(ids[sequences[piece.sequence_id].n_tokens :]) <= {
            9
        }
        ids_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert ids_by_doc == {
        doc_id: [*encode(text).ids, 0]
        for doc_id, text in (EDGE_CASE_TEXTS | texts).items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert pack_documents(table(spark, []), tokenizer_path, end_id=0).count() == 0


def test_ranking_equal_length_pieces_avoids_partition_skew(spark):
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0L AS start", "300L AS length", "1 AS rank"
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = place_pieces(pieces_df)
        assert largest_partition_share(packed_df) < 0.25
    assert packed_df.select("sequence_id", "offset").distinct().count() == 9000
    assert packed_df.select("sequence_id").distinct().count() == 3000
