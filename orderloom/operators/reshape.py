"""Reshape DataFrames so that a report over several tables or columns needs only one aggregation."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    label_col: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Like ``union_by_name``, but prepend a ``label_col`` column with each DataFrame's name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute structs of global aggregates in a single pass and return one row per struct."""
    return df.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))
