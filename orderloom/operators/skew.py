"""Skew-aware joins and aggregations for data where a few keys account for most rows.

Hot keys are detected by sampling the key columns. They only affect partitioning, so false
positives and false negatives never change a result. A single pass samples all ID columns of a
table, and the profile is cached for later joins that sample the same DataFrame.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, IntegralType, LongType, StringType

from orderloom.operators.sizes import (
    estimate_size_bytes,
    is_safe_to_broadcast,
    prevent_unsafe_broadcast,
    is_small,
    get_shuffle_partitions,
    estimate_partition_count,
)

MIN_HOT_ROWS = 20
MIN_SAMPLE_ROWS = 20_000
SAMPLE_ROWS_PER_PARTITION = 100
ASSUMED_BYTES_PER_ROW = 16

# Salt buckets are hashed to partitions, so an even distribution needs many buckets per partition.
SALT_BUCKETS_PER_PARTITION = 32

KEY_SALT_COLUMN = "_key_part"

_SALT_COLUMN = "_salt"
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

Key = tuple[str, ...]
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[Key, dict[int, int]]] = (
    WeakKeyDictionary()
)
_sampling_sources: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame. ``parts`` maps each key hash to its number of salt buckets."""

    rows: DataFrame
    key: Sequence[str]
    parts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts)

    @cached_property
    def is_hot(self) -> Column:
        return self._is_among(list(self.parts))

    @cached_property
    def part_count(self) -> Column:
        """The number of salt buckets for the row's key, or 1 if the key is not hot.

        Bucket counts are powers of two, so a few hash sets cover any number of keys.
        """
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.parts.items():
            hashes_by_count[count].append(key_hash)
        cases = (
            when(self._is_among(key_hashes), count)
            for count, key_hashes in hashes_by_count.items()
        )
        return coalesce(*cases, lit(1))

    def own_part(self, rows: DataFrame) -> Column:
        """Compute each row's salt from its input partition ID and first atomic non-key column.

        This spreads even exact duplicates and still allows all other columns to be pruned. Unlike
        a random salt, it is stable across task retries, regardless of row order.
        """
        atomic_columns = (
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        )
        row_hash = F.hash(
            spark_partition_id(), *[c for c in atomic_columns if c not in self.key][:1]
        )
        return when(self.is_hot, pmod(row_hash, self.part_count)).otherwise(0)

    def every_part(self, condition: Column | None = None) -> Column:
        """Explode each row across its key's salts. Rows that fail ``condition`` only get salt 0."""
        max_salt = self.part_count - 1
        max_salt = (
            max_salt if condition is None else when(condition, max_salt).otherwise(0)
        )
        return explode(sequence(lit(0), max_salt))

    def _is_among(self, key_hashes: list[int]) -> Column:
        return hash_key(self.rows, self.key).isin(key_hashes)


def hash_key(rows: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key columns, including null keys, independently of integer column width."""
    return xxhash64(
        *(
            col(name).cast(dtype)
            for name, dtype in zip(key, _normalize_key_types(rows, key))
        )
    )


def are_keys_hash_compatible(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> bool:
    """Return whether equal join keys are guaranteed to have the same hash in both DataFrames.

    Hashes may differ if one side needs a cast, or if a collation treats different strings as equal.
    """
    key_types = _normalize_key_types(rows, key)
    string_types = (dtype for dtype in key_types if isinstance(dtype, StringType))
    all_atomic = all(isinstance(dtype, AtomicType) for dtype in key_types)
    return (
        all_atomic
        and key_types == _normalize_key_types(other, key)
        and all(t == StringType() for t in string_types)
    )


def get_id_columns(rows: DataFrame) -> list[str]:
    """Return the ``LongType`` columns, which are the likely join keys."""
    return [field.name for field in rows.schema if field.dataType == LongType()]


def set_sampling_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Register a cheaper ``source_df`` (e.g. a join input) to sample for hot keys, and return ``df``."""
    _sampling_sources[df] = source_df
    return df


def get_sampling_source(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    source_df = _sampling_sources.get(rows)
    return (
        source_df
        if source_df is not None and set(key) <= set(source_df.columns)
        else rows
    )


def inherit_skew_profile(materialized_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``materialized_df``, a stored copy of ``rows``, reusing their source's cached skew profile.

    No resampling is needed: a key that overloads no partition in the full table cannot do so in a subset.
    """
    _hot_key_cache[materialized_df] = dict(
        _hot_key_cache.get(get_sampling_source(rows, rows.columns), {})
    )
    return materialized_df


def detect_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Detect keys that would each fill at least half a shuffle partition (at most two per partition).

    A table that is small even when decoded is not sampled, since a single task can process it.
    """
    rows = get_sampling_source(rows, key)
    if is_small(rows):
        return HotKeys(rows, key, {})
    profiles = _hot_key_cache.setdefault(rows, {})
    if tuple(key) not in profiles:
        keys_to_profile = {tuple(key), *((name,) for name in get_id_columns(rows))}
        profiles.update(_profile(rows, sorted(keys_to_profile.difference(profiles))))
    return HotKeys(rows, key, profiles[tuple(key)])


def balanced_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, spreading each hot key of ``rows`` (including null) across tasks.

    If ``other`` is small enough it is broadcast explicitly, since adaptive execution might otherwise
    fall back to an unsalted shuffle. If not, hot keys are salted, and only the matching rows of
    ``other`` are replicated to every salt. The partition count scales with the source size.

    ``like`` is a DataFrame with a similar key distribution that is sampled instead of
    ``rows``. Pass it whenever ``rows`` is expensive to compute.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"the join type must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}"
        )
    key = list(key)
    if is_safe_to_broadcast(other):
        return rows.join(broadcast(other), key, how)
    like = rows if like is None else like
    num_partitions = estimate_partition_count(like, other)
    hot_keys = are_keys_hash_compatible(rows, other, key) and detect_hot_keys(like, key)
    if hot_keys:
        rows = rows.withColumn(_SALT_COLUMN, hot_keys.own_part(rows))
        other = other.withColumn(_SALT_COLUMN, hot_keys.every_part())
        key = [*key, _SALT_COLUMN]
    if num_partitions:
        # Spark shuffles ``rows`` to the same partition count, unless already partitioned by the key.
        other = other.repartition(num_partitions, *key)
    rows = prevent_unsafe_broadcast(rows) if how == "inner" else rows
    return rows.join(prevent_unsafe_broadcast(other), key, how).drop(_SALT_COLUMN)


def cluster(
    rows: DataFrame,
    key: Sequence[str],
    like: DataFrame | None = None,
    partners: Sequence[DataFrame] = (),
) -> DataFrame:
    """Repartition by key, scaling the partition count with the source size of ``rows`` (or ``like``).

    ``partners`` are the DataFrames that will be joined on the key. Spark shuffles them into the
    same partitions, so their size is included.
    """
    num_partitions = estimate_partition_count(rows if like is None else like, *partners)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def repartition_unless_skewed(
    rows: DataFrame,
    key: Sequence[str],
    like: DataFrame | None = None,
    partners: Sequence[DataFrame] = (),
) -> DataFrame:
    """Repartition by key so that downstream aggregations and joins on it need no shuffle.

    If any key is hot, the input is returned unchanged, and each aggregation pre-aggregates on the
    map side before its own shuffle.
    """
    return (
        rows
        if detect_hot_keys(rows if like is None else like, key)
        else cluster(rows, key, like, partners)
    )


def group_by_key(
    rows: DataFrame,
    key: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
    for_join: bool = False,
    partners: Sequence[DataFrame] = (),
) -> DataFrame:
    """Apply ``aggregate_fn``, which must treat keys independently, scaling parallelism with source size.

    Pre-aggregated shuffles are limited to the session's partition count. For large tables, only
    hot keys use them, and all other keys are repartitioned, at the cost of a second scan.
    ``for_join`` repartitions the combined result by key; use it when few rows remain per key.
    ``partners`` is forwarded to the final ``cluster`` call.
    """
    like = rows if like is None else like
    hot_keys = detect_hot_keys(like, key)
    if not hot_keys or not estimate_partition_count(like, *partners):
        return aggregate_fn(repartition_unless_skewed(rows, key, like, partners))
    unskewed_df = cluster(rows.where(~hot_keys.is_hot), key, like)
    aggregated_df = aggregate_fn(unskewed_df).union(
        aggregate_fn(rows.where(hot_keys.is_hot))
    )
    return cluster(aggregated_df, key, like, partners) if for_join else aggregated_df


def repartition_with_salt(
    rows: DataFrame, key: Sequence[str], salt_by: str, like: DataFrame | None = None
) -> DataFrame:
    """Add ``KEY_SALT_COLUMN`` and repartition by key and salt, so grouping on both needs no shuffle.

    Only hot keys get multiple salts. Rows with the same key and ``salt_by`` value share a salt.
    """
    hot_keys = detect_hot_keys(rows if like is None else like, key)
    salted_df = rows.withColumn(
        KEY_SALT_COLUMN, pmod(xxhash64(salt_by), hot_keys.part_count)
    )
    return cluster(salted_df, [*key, KEY_SALT_COLUMN])


def _profile(rows: DataFrame, keys: Sequence[Key]) -> dict[Key, dict[int, int]]:
    """For each key, map the hashes of its hot values to their salt bucket counts."""
    num_partitions = estimate_partition_count(rows) or get_shuffle_partitions(rows)
    size_bytes = estimate_size_bytes(rows)
    target_rows = max(MIN_SAMPLE_ROWS, SAMPLE_ROWS_PER_PARTITION * num_partitions)
    fraction = (
        min(1.0, target_rows * ASSUMED_BYTES_PER_ROW / size_bytes)
        if size_bytes
        else 1.0
    )
    sample_size, heavy_hitters = _sample_heavy_hitters(
        rows, keys, fraction, num_partitions
    )
    if fraction < 1 and sample_size < min(
        target_rows / 2, 2 * num_partitions * MIN_HOT_ROWS
    ):
        # Resample: the size estimate ignores filters, which left too few rows to detect hot keys.
        fraction = (
            min(1.0, fraction * target_rows / sample_size) if sample_size else 1.0
        )
        sample_size, heavy_hitters = _sample_heavy_hitters(
            rows, keys, fraction, num_partitions
        )
    bucket_counts = {key: {} for key in keys}
    for key_index, key_hash, count in heavy_hitters:
        if count >= sample_size / (2 * num_partitions):
            required_buckets = min(
                count, SALT_BUCKETS_PER_PARTITION * num_partitions * count / sample_size
            )
            bucket_counts[keys[key_index]][key_hash] = 1 << math.ceil(
                math.log2(required_buckets)
            )
    return bucket_counts


def _sample_heavy_hitters(
    rows: DataFrame, keys: Sequence[Key], fraction: float, num_partitions: int
) -> tuple[int, list[tuple[int, int, int]]]:
    """Return the sample size and the most frequent values, up to the maximum possible number of hot keys.

    Each entry is (key index, key hash, count). A constant appended to the keys counts the sampled rows.
    """
    key_hashes = array(*(hash_key(rows, key) for key in keys), lit(0))
    columns = sorted({name for key in keys for name in key})
    sample_df = (
        rows.select(*columns)
        .sample(fraction=fraction, seed=0)
        .select(posexplode(key_hashes))
    )
    counts_df = sample_df.groupBy("pos", "col").count()
    counts_df = counts_df.where(f"pos = {len(keys)} OR count >= {MIN_HOT_ROWS}")
    ranked_df = counts_df.orderBy(desc("count"), desc("pos"), "col")
    top_rows = ranked_df.limit(2 * num_partitions * len(keys) + 1).collect()
    return (top_rows[0]["count"], top_rows[1:]) if top_rows else (0, [])


def _normalize_key_types(rows: DataFrame, key: Sequence[str]) -> list[DataType]:
    key_types = (rows.schema[name].dataType for name in key)
    return [
        LongType() if isinstance(dtype, IntegralType) else dtype for dtype in key_types
    ]
