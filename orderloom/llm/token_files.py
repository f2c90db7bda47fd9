"""Store token ids in Arrow stream files for zero-copy reads during training.

The documents' token ids are concatenated in ascending ``doc_id`` order and partitioned across files.
Each row of a file is one sequence:

``input_ids``       fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them
``attention_mask``  fixed-size list of bits, false for padding at the end of a file's last sequence
``doc_ids``         ids of the documents that start in this sequence
``doc_starts``      start offset of each of those documents within the sequence

The Parquet table ``manifest`` lists the files and their global offsets. It is committed last and
lists only files from successful tasks, so orphaned files from lost executors are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderloom.folders import Folder
from orderloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    offsets_to_parent_indices,
    split_text_batches,
)
from orderloom.llm.corpus import select_deduplicated_texts
from orderloom.llm.tokens import TOKEN_ID_DTYPE, broadcast_tokenizer, worker_encoder

MANIFEST_DIR = "manifest"


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, uri: str):
        self._table = _open_stream(uri).read_all()

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        ids = self._table["input_ids"][index]
        mask = self._table["attention_mask"][index]
        return ids.values.to_numpy(zero_copy_only=True), mask.values


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
) -> DataFrame:
    """Tokenize the documents, write them to a new folder and return its manifest.

    Each task writes one file for its ``doc_id`` range. ``path`` must be shared storage that PyArrow
    can write to. ``end_id`` is appended to every document, so a null or empty text encodes to just
    ``end_id``. Long texts span as many sequences as needed.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    folder = Folder(docs.sparkSession, path)
    if (folder / MANIFEST_DIR).exists():
        raise FileExistsError(f"{path} already holds token files")
    folder.file_system.mkdirs(folder.hadoop_path)
    uri = folder.uri
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_text_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = worker_encoder(definition.value)
        first_doc_id = first_batch["doc_id"][0].as_py()
        id_dtype = np.uint16 if max(encoder.largest_id, end_id) < 1 << 16 else np.uint32
        file_name = f"tokens-{first_doc_id}-{uuid.uuid4().hex}.arrows"
        fs, file_path = FileSystem.from_uri(f"{uri}/{file_name}")
        with fs.open_output_stream(file_path) as sink:
            writer = _SequenceWriter(sink, id_dtype, sequence_length)
            for batch in chain([first_batch], batches):
                writer.add(
                    batch["doc_id"].to_numpy(), *encoder.encode(batch["text"], end_id)
                )
            writer.close(pad_id=end_id)
        entry = {
            "file": file_name,
            "first_doc_id": first_doc_id,
            "n_tokens": writer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = select_deduplicated_texts(docs).orderBy("doc_id")
    file_entries = sorted_docs.mapInArrow(
        write_partition, "file string, first_doc_id long, n_tokens long"
    )
    n_sequences = expr(f"(n_tokens + {sequence_length - 1}) div {sequence_length}")
    # An unpartitioned window is safe here because there is only one row per task.
    cumulative_window = Window.orderBy("first_doc_id")
    manifest = file_entries.withColumns(
        {
            "n_sequences": n_sequences,
            "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
            "first_sequence": F.sum(n_sequences).over(cumulative_window) - n_sequences,
        }
    )
    manifest.write.parquet((folder / MANIFEST_DIR).path)
    return (folder / MANIFEST_DIR).read()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents from a folder of token files, using one task per file.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit, including the end id).
    """
    folder = Folder(spark, path)
    uri = folder.uri
    manifest = (folder / MANIFEST_DIR).read().select("file", "first_token")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_stream(f"{uri}/{entry['file']}") as sequences:
                yield from _reconstruct_documents(sequences, entry["first_token"])

    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class _SequenceWriter:
    """Streaming writer that flushes complete sequences and buffers only the trailing partial one."""

    def __init__(self, sink: pa.NativeFile, id_dtype: type, length: int):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int64()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._length = length
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = self._starts = np.empty(0, np.int64)
        self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids = np.concatenate((self._doc_ids, doc_ids))
        self._starts = np.concatenate((self._starts, len(self._ids) + offsets[:-1]))
        self._ids = np.concatenate((self._ids, ids), dtype=self._ids.dtype)
        self.n_tokens += len(ids)
        self._write_whole_sequences(padding=0)

    def close(self, pad_id: int) -> None:
        padding = -len(self._ids) % self._length
        self._ids = np.pad(self._ids, (0, padding), constant_values=pad_id)
        self._write_whole_sequences(padding)
        self._stream.close()

    def _write_whole_sequences(self, padding: int) -> None:
        flush_size = len(self._ids) - len(self._ids) % self._length
        if not flush_size:
            return
        list_offsets = np.searchsorted(
            self._starts, np.arange(0, flush_size + 1, self._length)
        )
        n_docs = list_offsets[-1]
        mask = np.pad(np.ones(flush_size - padding, bool), (0, padding))
        columns = [
            pa.FixedSizeListArray.from_arrays(self._ids[:flush_size], self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            to_list_array(self._doc_ids[:n_docs], list_offsets),
            to_list_array(self._starts[:n_docs] % self._length, list_offsets),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[flush_size:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - flush_size


def _reconstruct_documents(
    sequences: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from a file's sequences, buffering only the last document between batches."""
    ids, doc_ids, starts = (
        np.empty(0, TOKEN_ID_DTYPE),
        np.empty(0, np.int64),
        np.empty(0, np.int64),
    )

    def build_document_batch(boundaries: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": doc_ids[: len(boundaries) - 1],
                "start": token_offset + boundaries[:-1],
                "n_tokens": np.diff(boundaries),
                "ids": to_binary_array(ids, boundaries),
            }
        )

    for batch in sequences:
        doc_starts, offsets = flatten_lists(batch["doc_starts"])
        doc_starts = (
            doc_starts
            + offsets_to_parent_indices(offsets) * batch["input_ids"].type.list_size
        )
        starts = np.concatenate((starts, len(ids) + doc_starts))
        doc_ids = np.concatenate((doc_ids, flatten_lists(batch["doc_ids"])[0]))
        unpadded = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate((ids, unpadded.to_numpy()), dtype=TOKEN_ID_DTYPE)
        yield build_document_batch(starts)
        last_start = starts[-1]
        ids, doc_ids, starts = ids[last_start:], doc_ids[-1:], starts[-1:] - last_start
        token_offset += last_start
    yield build_document_batch(np.append(starts, len(ids)))


def _open_stream(uri: str) -> pa.ipc.RecordBatchStreamReader:
    fs, file_path = FileSystem.from_uri(uri)
    is_local = isinstance(fs, LocalFileSystem)
    return pa.ipc.open_stream(
        pa.memory_map(file_path) if is_local else fs.open_input_stream(file_path)
    )
