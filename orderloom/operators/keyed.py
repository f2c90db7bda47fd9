"""Filter a DataFrame by another's keys using semi joins, anti joins and range predicates."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    isnotnull,
    lit,
    log2,
    posexplode,
    signum,
)
from pyspark.sql.types import IntegralType

from orderloom.functions.predicates import any_of, has_null
from orderloom.operators.bloom import BROADCAST_LIMIT_BYTES, BloomFilter
from orderloom.operators.reshape import union_by_name
from orderloom.operators.sizes import (
    estimate_size_bytes,
    is_safe_to_broadcast,
    is_small,
)
from orderloom.operators.skew import (
    balanced_join,
    are_keys_hash_compatible,
    detect_hot_keys,
    get_id_columns,
    set_sampling_source,
    get_sampling_source,
)

# Minimum size ratio of a table's key columns to the reference keys for a semi-join Bloom filter.
BLOOM_FILTER_SIZE_RATIO = 25

# Use several ranges so that a few outlier IDs cannot stretch a single range over the whole table.
MAX_RANGES = 6
CELLS_PER_DOUBLING = 16

Ranges = list[tuple[int, int]]

# Concurrent extracts that read keys from the same DataFrame wait on its lock and share one scan.
_range_cache: WeakKeyDictionary[DataFrame, tuple[Lock, dict[str, Ranges]]] = (
    WeakKeyDictionary()
)


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys, excluding those containing a null, which can never match."""
    return df.select(*key).where(~has_null(key)).distinct()


def key_range_predicate(
    df: DataFrame, reference_df: DataFrame, key: Sequence[str]
) -> Column | None:
    """Build a predicate limiting the first integer key column to ranges covering ``reference_df``.

    The predicate is true for every matching row, is never null, and can be pushed down to the scan.
    When IDs increase over time, a join with recent rows therefore avoids reading or shuffling the
    older part of a large table. Returns None if ``df`` is small or has no integer key column.
    """
    integer_cols = [
        name
        for name in key
        if all(
            isinstance(side.schema[name].dataType, IntegralType)
            for side in (df, reference_df)
        )
    ]
    if not integer_cols or is_small(df):
        return None
    name, (lock, ranges) = integer_cols[0], _range_cache.setdefault(
        reference_df, (Lock(), {})
    )
    with lock:
        if name not in ranges:
            ranges.update(
                _covering_ranges(
                    reference_df, sorted({name, *get_id_columns(reference_df)})
                )
            )
    return isnotnull(name) & any_of(
        col(name).between(*bounds) for bounds in ranges[name]
    )


def filter_by_key_range(
    df: DataFrame, reference_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``df`` by ``key_range_predicate``, if one applies."""
    predicate = key_range_predicate(df, reference_df, key)
    return df if predicate is None else df.where(predicate)


def semi_join(df: DataFrame, reference_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``reference_df``, preserving duplicates in ``df``.

    A small key set is broadcast. A larger one that is still small relative to ``df`` is first applied
    as a Bloom filter, if within the broadcast limit, so that few non-matching rows are shuffled.
    """
    candidates_df = filter_by_key_range(df, reference_df, key).where(~has_null(key))
    prefiltered_df = candidates_df
    if _should_use_bloom_filter(reference_df, df, key):
        bloom_filter = BloomFilter.of(reference_df, key)
        if bloom_filter.size_bytes <= BROADCAST_LIMIT_BYTES:
            prefiltered_df = bloom_filter.admit(candidates_df)
    keys_df = distinct_keys(reference_df, key)
    sampling_df = get_sampling_source(df, key)
    like = candidates_df if sampling_df is df else sampling_df
    matched_df = balanced_join(prefiltered_df, keys_df, key, "left_semi", like).select(
        *df.columns
    )
    return set_sampling_source(matched_df, like)


def semi_join_any(df: DataFrame, reference_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the rows that match any of ``reference_dfs``, using each one's columns as its join key.

    All key sets that can be broadcast share a single scan of ``df``. Each larger one needs its own
    ``semi_join``, so a row that matches several key sets may be duplicated.
    """
    flagged_df, flag_cols, matched_dfs = df, [], []
    for reference_df in reference_dfs:
        keys_df = distinct_keys(reference_df, reference_df.columns)
        if is_safe_to_broadcast(keys_df):
            flag_cols.append(f"_listed{len(flag_cols)}")
            flagged_df = flagged_df.join(
                broadcast(keys_df.withColumn(flag_cols[-1], lit(True))),
                keys_df.columns,
                "left",
            )
        else:
            matched_dfs.append(semi_join(df, reference_df, reference_df.columns))
    if flag_cols:
        matched_dfs.append(
            flagged_df.where(any_of(map(isnotnull, flag_cols))).select(*df.columns)
        )
    return union_by_name(matched_dfs)


def anti_join(df: DataFrame, reference_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``reference_df`` or contains a null.

    A small key set is broadcast. A larger one is first applied as a Bloom filter, if within the
    broadcast limit, so only possible matches are shuffled for the exact join. This reads both
    inputs twice, so it is skipped for database sources.
    """
    keys_df = distinct_keys(reference_df, key)

    def exact_anti_join(candidates_df: DataFrame) -> DataFrame:
        return balanced_join(candidates_df, keys_df, key, "left_anti", like=df).select(
            *df.columns
        )

    is_file_backed = None not in (estimate_size_bytes(df), estimate_size_bytes(keys_df))
    if (
        is_file_backed
        and are_keys_hash_compatible(df, keys_df, key)
        and not is_safe_to_broadcast(keys_df)
        and not is_small(df)
    ):
        bloom_filter = BloomFilter.of(reference_df, key)
        if bloom_filter.size_bytes <= BROADCAST_LIMIT_BYTES:
            return bloom_filter.reject(df).union(
                exact_anti_join(bloom_filter.admit(df))
            )
    return exact_anti_join(df)


def is_shuffled_by_key(
    matched_df: DataFrame, reference_df: DataFrame, key: Sequence[str]
) -> bool:
    """Return whether ``semi_join`` shuffled these rows without splitting a key across partitions."""
    if estimate_size_bytes(matched_df) is None or is_safe_to_broadcast(
        distinct_keys(reference_df, key)
    ):
        return False
    return not detect_hot_keys(matched_df, key)


def _covering_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Ranges]:
    """Compute ranges that cover all values of each integer column, excluding the widest gaps.

    Gaps are found using log-scale bins; about 2,000 bins span all 64-bit values.
    """
    value = col("value")
    values_df = df.select(posexplode(array(*columns)).alias("column", "value")).dropna()
    bin_id = signum(value) * ceil(
        CELLS_PER_DOUBLING * log2(F.abs(value.cast("double")) + 1)
    )
    bins = values_df.groupBy("column", bin_id).agg(F.min(value), F.max(value)).collect()
    return {
        name: _split_at_widest_gaps(
            sorted(row[2:] for row in bins if row.column == index)
        )
        for index, name in enumerate(columns)
    }


def _split_at_widest_gaps(ranges: Ranges) -> Ranges:
    if not ranges:
        return []
    gaps = ((left[1], right[0]) for left, right in pairwise(ranges))
    widest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain.from_iterable(widest_gaps), ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))


def _should_use_bloom_filter(
    keys_df: DataFrame, df: DataFrame, key: Sequence[str]
) -> bool:
    keys_df = keys_df.select(*key)
    if is_small(keys_df) or not are_keys_hash_compatible(keys_df, df, key):
        return False
    sizes = estimate_size_bytes(keys_df), estimate_size_bytes(df.select(*key))
    return None not in sizes and sizes[0] * BLOOM_FILTER_SIZE_RATIO <= sizes[1]
