import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm.token_files import TokenFile, read_token_files, write_token_files
from orderloom.llm.tokens import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, random_words, table
from tests.support import sql_settings

MANY_FILES_AND_BATCHES = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


@pytest.mark.parametrize(
    "end_id, id_type, length", [(1, np.uint16, 16), (70_000, np.uint32, 3)]
)
def test_round_trip_by_document_and_by_sequence(
    spark, tmp_path, end_id, id_type, length
):
    rng = random.Random(0)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    output_dir = tmp_path / "ids é"
    texts = {
        doc_id: " ".join(random_words(rng, rng.randrange(8)))
        for doc_id in range(10, 200)
    }
    docs_df = table(spark, [*EDGE_CASE_ROWS, *texts.items()])
    with sql_settings(spark, MANY_FILES_AND_BATCHES):
        manifest_df = write_token_files(
            docs_df, str(output_dir), tokenizer_path, end_id, length
        )
    # Simulate a partial file left behind by a failed task.
    (output_dir / "tokens-0-lost.arrows").write_bytes(b"unfinished")
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected_ids, expected_rows = [], []
    for doc_id, text in sorted((EDGE_CASE_TEXTS | texts).items()):
        ids = [*encode(text).ids, end_id]
        expected_rows.append(
            (doc_id, len(expected_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        expected_ids += ids
    assert (
        sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
        == expected_rows
    )

    actual_ids = []
    entries = manifest_df.orderBy("first_sequence").collect()
    for entry in entries:
        allocated_before = pa.total_allocated_bytes()
        sequences = TokenFile(str(output_dir / entry.file))
        assert pa.total_allocated_bytes() <= allocated_before
        assert (len(sequences), len(actual_ids)) == (
            entry.n_sequences,
            entry.first_token,
        )
        for ids, mask in sequences:
            assert (ids.dtype, len(ids), len(mask)) == (id_type, length, length)
            actual_ids += ids[: mask.true_count].tolist()
    assert actual_ids == expected_ids and len(entries) > 1


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    write_args = (str(tmp_path), resolve_tokenizer_path("word_bpe_49k.json"), 1)
    assert write_token_files(table(spark, []), *write_args).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, [(1, "more")]), *write_args)
