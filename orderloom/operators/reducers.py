"""Aggregate one column per group with a custom Python reducer."""

from __future__ import annotations

import logging
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DataType, StructType

from orderloom.operators.skew import HotKeys, cluster, detect_hot_keys
from orderloom.session import ship_package

log = logging.getLogger(__name__)

GROUPS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Reducer:
    """An aggregation that reduces a group's values to one value of ``result_type`` (a DDL string).

    ``reduce`` receives a pandas Series including duplicates and nulls, in no guaranteed order. It is
    Arrow-backed, so nullable integers keep 64-bit precision. The whole Series must fit in one task's
    memory; use a ``MergingReducer`` for groups that may be too large.
    """

    reduce: Callable[[pd.Series], Any]
    result_type: str

    def parts(self, batch: pa.RecordBatch, offsets: list[int]) -> Iterator[pa.Array]:
        counts = batch["count"].to_numpy()
        values = batch["value"].take(np.repeat(np.arange(len(batch)), counts))
        return (
            values[start:end]
            for start, end in pairwise(np.append(0, counts.cumsum())[offsets])
        )

    def finish(self, chunks: Iterable[pa.Array]) -> Any:
        result = self.reduce(
            pd.Series(pd.arrays.ArrowExtensionArray(pa.chunked_array(chunks)))
        )
        return None if result is pd.NA else result


@dataclass(frozen=True)
class MergingReducer:
    """A reducer that supports partial aggregation, so a hot group can be split across tasks.

    ``partial`` aggregates a subset of a group's distinct values, with their counts in the whole group,
    into a small picklable state. ``merge`` combines all partial states into the final result.
    """

    partial: Callable[[list, list[int]], Any]
    merge: Callable[[Iterable], Any]
    result_type: str

    def parts(self, batch: pa.RecordBatch, offsets: list[int]) -> Iterator:
        values = _as_list(batch["value"])
        counts = _as_list(batch["count"])
        return (
            self.partial(values[start:end], counts[start:end])
            for start, end in pairwise(offsets)
        )

    def finish(self, states: Iterable) -> Any:
        return self.merge(states)


def most_frequent_value(result_type: str) -> MergingReducer:
    """Build a reducer for the mode of non-null values: the smallest on ties, null if there are none."""

    def partial_mode(values: list, counts: list[int]) -> tuple[int, Any]:
        candidates = (
            (-count, value) for value, count in zip(values, counts) if value is not None
        )
        return min(candidates, default=(0, None))

    return MergingReducer(partial_mode, lambda states: min(states)[1], result_type)


def reduce_groups(
    df: DataFrame,
    group_col: str,
    value_col: str,
    reducer: Reducer | MergingReducer,
    output_col: str = "reduced_value",
) -> DataFrame:
    """Apply ``reducer`` to ``value_col``, returning one row per non-null ``group_col`` value.

    Each distinct value in a group is sent to Python once, with its count. Hot groups are
    pre-aggregated before the shuffle, and split across tasks if the reducer supports merging.
    """
    ship_package(df.sparkSession)
    result_type = DataType.fromDDL(reducer.result_type)
    pairs_df = df.select(col(group_col).alias("group"), col(value_col).alias("value"))
    pairs_df = pairs_df.where(col("group").isNotNull())

    def reduce_unskewed(unskewed_df: DataFrame) -> DataFrame:
        counts_df = cluster(unskewed_df, ["group"]).groupBy("group", "value").count()
        return _reduce_partitions(counts_df, reducer.parts, reducer.finish, result_type)

    hot_keys = detect_hot_keys(pairs_df, ["group"])
    if not hot_keys:
        return reduce_unskewed(pairs_df).toDF(group_col, output_col)
    hot_results_df = _reduce_hot_groups(hot_keys, reducer, result_type)
    return (
        reduce_unskewed(pairs_df.where(~hot_keys.is_hot))
        .union(hot_results_df)
        .toDF(group_col, output_col)
    )


def _reduce_hot_groups(
    hot_keys: HotKeys, reducer: Reducer | MergingReducer, result_type: DataType
) -> DataFrame:
    counts_df = hot_keys.rows.where(hot_keys.is_hot).groupBy("group", "value").count()
    if isinstance(reducer, Reducer):
        log.warning(
            "the reducer cannot merge, so one task holds all values of a hot group"
        )
        return _reduce_partitions(
            counts_df.repartition("group"), reducer.parts, reducer.finish, result_type
        )

    def slice_pickled_states(
        batch: pa.RecordBatch, offsets: list[int]
    ) -> Iterator[list]:
        pickled_states = batch["value"].to_pylist()
        return (pickled_states[start:end] for start, end in pairwise(offsets))

    def merge_states(chunks: Iterable[list]) -> Any:
        return reducer.merge(
            state
            for chunk in chunks
            for payload in chunk
            for state in pickle.loads(payload)
        )

    # The count's shuffle already spread each group across tasks, so each computes its partial states.
    states_df = _reduce_partitions(
        counts_df,
        reducer.parts,
        lambda states: pickle.dumps(list(states)),
        BinaryType(),
    )
    return _reduce_partitions(
        states_df.repartition("group"), slice_pickled_states, merge_states, result_type
    )


def _reduce_partitions(
    df: DataFrame, partial_fn: Callable, merge_fn: Callable, result_type: DataType
) -> DataFrame:
    """Within each partition, apply ``partial_fn`` per batch, then ``merge_fn`` per group."""
    schema = StructType([df.schema["group"]]).add("value", result_type)
    arrow_schema = to_arrow_schema(schema)

    def iter_keyed_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            runs = pc.run_end_encode(batch["group"])
            yield from zip(
                _as_list(runs.values), partial_fn(batch, [0, *_as_list(runs.run_ends)])
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_keyed_partials(batches), itemgetter(0))
        results = (
            (group, merge_fn(map(itemgetter(1), partials)))
            for group, partials in groups
        )
        while chunk := list(islice(results, GROUPS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.sortWithinPartitions("group").mapInArrow(reduce_partition, schema)


def _as_list(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list. Integers go through NumPy, which is much faster."""
    if not pa.types.is_integer(column.type):
        return column.to_pylist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
