"""Validate reports on the generated tables against reference SQL or directly computed results."""

import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.tokens import resolve_tokenizer_path
from tests.llm.support import collect_by_id
from tests.support import to_multiset


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def column_by_id(folder: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def token_ids(folder: str, tokenizer_name: str, end_id: int) -> dict[int, np.ndarray]:
    texts = column_by_id(folder, "documents", "text")
    encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode_batch
    encodings = encode(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, end_id], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.license_labels, queries.BASE_LICENSE_PHRASES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
    ],
    ids=["passages", "licenses", "near duplicates", "lines"],
)
def test_report_matches_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert to_multiset(
            query(spark, folder).select(*expected.columns)
        ) == to_multiset(expected.fetchall())


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder):
    items = [
        text.lower() for text in column_by_id(folder, "benchmark", "text").values()
    ]
    texts = column_by_id(folder, "documents", "text")
    expected = {
        doc_id: any(item in text.lower() for item in items)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_leaks(spark, folder), "contaminated")
        == expected
    )


def test_neighbours_meet_recall_target(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    vectors = column_by_id(folder, "embeddings", "embedding")
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    ground_truth = {
        (query_id, neighbour_id)
        for query_id, point in zip(ids[ids % 20 == 0], points[ids % 20 == 0])
        for neighbour_id in ids[ids != query_id][
            np.argsort(-points[ids != query_id] @ point)[:20]
        ]
    }
    actual = to_multiset(
        queries.embedding_neighbours(spark, folder).select("query_id", "vec_id")
    )
    assert len(actual) == len(ground_truth)
    assert len(ground_truth & set(actual)) >= 0.9 * len(ground_truth)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = column_by_id(folder, "labels", "toxic")
    predictions = collect_by_id(
        queries.toxicity_scores(spark, folder).where("held_out"), "predicted"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions)
    confusion_matrix = to_multiset(
        (labels[doc_id], pred)
        for doc_id, pred in predictions.items()
        if doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_packing_preserves_all_tokens_with_low_padding(spark, folder):
    ids = token_ids(folder, queries.PACKING_TOKENIZER, queries.PACKING_END_ID)
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens >= 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_token_files_round_trip(spark, folder):
    ids = token_ids(folder, queries.FILE_TOKENIZER, queries.FILE_END_ID)
    starts = np.cumsum([0, *map(len, ids.values())])
    expected = {
        doc_id: (start, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, start in zip(ids, starts)
    }
    result_df = queries.token_file_contents(spark, folder)
    assert collect_by_id(result_df, "start", "n_tokens", "ids_crc32") == expected


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, folder):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[0-9a-fA-F]{40}"
    )
    pseudonymized = collect_by_id(queries.pseudonymized_texts(spark, folder), "text")
    for doc_id, text in column_by_id(folder, "documents", "text").items():
        pii_values = pii_pattern.findall(text)
        assert not any(value in pseudonymized[doc_id] for value in pii_values)
        assert len(pseudonymized[doc_id]) == len(text) and (
            pseudonymized[doc_id] == text
        ) == (not pii_values)
