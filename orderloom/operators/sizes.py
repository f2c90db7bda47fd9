"""Size estimates used to choose execution plans. They never affect query results.

Spark estimates file sources by compressed size, and half a megabyte of Parquet can hold thirty
million identical rows. Files that look small are therefore measured once, by row count and decoded width.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

# Typical tables expand by less than this factor when decoded.
DEFAULT_EXPANSION_FACTOR = 10

_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_MAX_CACHE_ENTRIES = 10_000
_decoded_bytes_cache: dict[tuple[int, int], int] = {}


def input_bytes(df: DataFrame) -> int | None:
    """Return the total on-disk size of all sources, or None if any is unknown (e.g. a database)."""
    total_bytes = sum(map(_get_plan_size_bytes, _get_leaf_scans(df)))
    return total_bytes if total_bytes < _get_sql_conf(df).defaultSizeInBytes() else None


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Estimate the DataFrame's on-disk size, or return None if ``input_bytes`` is unknown.

    Spark estimates a join as the product of its sides' sizes, so the result is capped at the input size.
    """
    source_bytes = input_bytes(df)
    return source_bytes and min(
        _get_plan_size_bytes(_get_optimized_plan(df)), source_bytes
    )


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Coalesce to roughly the partition count of a source scan, targeting at least one per core.

    With thousands of shuffle partitions, even a small table would otherwise produce thousands of files.
    """
    source_bytes = input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if source_bytes is None:
        return df
    return df.coalesce(
        cores
        * (1 + source_bytes // (cores * _get_sql_conf(df).filesMaxPartitionBytes()))
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``estimate_size_bytes`` is within the broadcast threshold and decoded size is bounded.

    The decoded size may be up to ``DEFAULT_EXPANSION_FACTOR`` times ``spark.sql.autoBroadcastJoinThreshold``.
    """
    size_bytes = estimate_size_bytes(df)
    return size_bytes is not None and _is_within_broadcast_threshold(df, size_bytes)


def is_safe_to_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, even if its joins fan out."""
    return _is_within_broadcast_threshold(
        df, _get_plan_size_bytes(_get_optimized_plan(df))
    )


def prevent_unsafe_broadcast(df: DataFrame) -> DataFrame:
    """Add a merge join hint if Spark would broadcast the DataFrame only because it compresses well."""
    within_threshold = (
        _get_plan_size_bytes(_get_optimized_plan(df))
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )
    return df.hint("merge") if within_threshold and not is_safe_to_broadcast(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before any adaptive coalescing."""
    return _get_sql_conf(df).numShufflePartitions()


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Estimate the partition count that keeps decoded input per task within the advisory size.

    Adaptive execution never adds partitions, and coalesces them by compressed size. Returns a multiple
    of the session's shuffle partition count, or None if no override is needed. Unknown sizes count as 0.
    """
    spark = dfs[0].sparkSession
    shuffle_partitions = get_shuffle_partitions(dfs[0])
    scan_sizes = {
        scan.semanticHash(): _get_plan_size_bytes(scan)
        for df in dfs
        for scan in _get_leaf_scans(df)
    }
    unknown_size = _get_sql_conf(dfs[0]).defaultSizeInBytes()
    decoded_bytes = DEFAULT_EXPANSION_FACTOR * sum(
        size for size in scan_sizes.values() if size < unknown_size
    )
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    required_partitions = decoded_bytes / java_utils.byteStringAsBytes(
        spark.conf.get(_PARTITION_SIZE_CONF)
    )
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return shuffle_partitions * math.ceil(required_partitions / shuffle_partitions)


def decoded_size_expr(schema: StructType) -> Column:
    """Return an aggregate expression estimating the in-memory size of rows with this schema."""
    row_bytes = lit(8 * (1 + len(schema))).cast("long")
    for field in schema:
        column = col(f"`{field.name.replace('`', '``')}`")
        if not isinstance(field.dataType, AtomicType):
            row_bytes += octet_length(to_json(array(column)))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(column))
    return zeroifnull(F.sum(row_bytes))


def cache_decoded_size(scan_df: DataFrame, size_bytes: int) -> None:
    """Cache a plain file scan's decoded size, so files measured on write are not measured again."""
    if len(_decoded_bytes_cache) >= _MAX_CACHE_ENTRIES:
        _decoded_bytes_cache.clear()
    _decoded_bytes_cache[_get_scan_cache_key(_get_optimized_plan(scan_df))] = size_bytes


def _is_within_broadcast_threshold(df: DataFrame, size_bytes: int) -> bool:
    threshold = _get_sql_conf(df).autoBroadcastJoinThreshold()
    if size_bytes > threshold:
        return False
    # Only measure small files: a small estimate over large files, or no files, is already row-based.
    limit = DEFAULT_EXPANSION_FACTOR * threshold
    scans = (
        s
        for s in _get_leaf_scans(df)
        if s.nodeName() == "LogicalRelation" and _get_plan_size_bytes(s) <= limit
    )
    return all(size_bytes * _get_expansion_ratio(df, scan) <= limit for scan in scans)


def _get_expansion_ratio(df: DataFrame, scan) -> float:
    """Return the ratio of a scan's decoded size to its on-disk size."""
    decoded_bytes = _decoded_bytes_cache.get(_get_scan_cache_key(scan))
    if decoded_bytes is None:
        spark = df.sparkSession
        scan_df = DataFrame(
            spark._jsparkSession.baseRelationToDataFrame(scan.relation()), spark
        )
        decoded_bytes = scan_df.agg(decoded_size_expr(scan_df.schema)).first()[0]
        cache_decoded_size(scan_df, decoded_bytes)
    return decoded_bytes / max(_get_plan_size_bytes(scan), 1)


def _get_scan_cache_key(scan) -> tuple[int, int]:
    """Return a cache key that changes with the scan's paths, columns and total file size."""
    return scan.relation().hashCode(), scan.relation().sizeInBytes()


def _get_leaf_scans(df: DataFrame) -> Iterator:
    leaves = _get_optimized_plan(df).collectLeaves()
    return map(leaves.apply, range(leaves.size()))


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jconf
