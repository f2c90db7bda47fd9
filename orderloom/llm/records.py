"""Pack fixed-size records into binary blobs to avoid per-row overhead in large shuffles."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import to_binary_array, changes, flatten_bytes
from orderloom.operators.sizes import get_shuffle_partitions

PACKED_SCHEMA = "bucket long, records binary"
RECORDS_PER_BATCH = 500_000


def bucket_count(df: DataFrame, num_records: int) -> int:
    """Return a bucket count high enough to fit each bucket in task memory and keep the cluster busy."""
    return max(
        math.ceil(num_records / RECORDS_PER_BATCH), 2 * get_shuffle_partitions(df)
    )


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int = RECORDS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach ``min_size`` elements; the last may be smaller."""
    buffer, buffered_count = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_count += len(array)
        if buffered_count >= min_size:
            yield np.concatenate(buffer)
            buffer, buffered_count = [], 0
    if buffered_count:
        yield np.concatenate(buffer)


def pack_records(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition records into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(changes(bucket_ids[order]))
    packed = to_binary_array(records.take(order), np.append(bucket_starts, len(order)))
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]].astype(np.int64), "records": packed}
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(packed["records"].combine_chunks())[0].view(dtype)


def to_arrow_table(records: np.ndarray, *fields: str) -> pa.Table:
    return pa.table({field: np.ascontiguousarray(records[field]) for field in fields})
