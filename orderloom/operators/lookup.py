"""Enrich a DataFrame with attributes from a lookup table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from orderloom.operators.skew import (
    HotKeys,
    balanced_join,
    are_keys_hash_compatible,
    detect_hot_keys,
)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    attributes: Mapping[str, str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join lookup columns onto ``df``; ``attributes`` maps each column to its output name.

    Null or unmatched keys produce nulls. Duplicate lookup keys produce one row per match: silently
    deduplicating would hide a data error that the destination's key validation is meant to catch.
    Handles hot keys on either side. ``like`` is passed through to ``balanced_join``.
    """
    renamed_df = lookup_df.select(key, *attributes).toDF(key, *attributes.values())
    output_cols = [*df.columns, *attributes.values()]
    hot_keys = are_keys_hash_compatible(df, renamed_df, [key]) and detect_hot_keys(
        lookup_df, [key]
    )
    if hot_keys:
        return _join_skewed(df, renamed_df, hot_keys, like).select(*output_cols)
    return balanced_join(df, renamed_df, [key], "left", like).select(*output_cols)


def prefixed_aliases(prefix: str, *columns: str) -> dict[str, str]:
    """Map each column to its prefixed name, for use in ``join_lookup``. The prefix may be empty."""
    return {column: prefix + column for column in columns}


def _join_skewed(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, like: DataFrame | None
) -> DataFrame:
    """Left join with salting for the lookup's hot keys, which adaptive query execution cannot split.

    A row with a hot key is replicated for every salt value. At least one replica is guaranteed to
    match, so the unmatched replicas can be dropped.
    """
    key = list(hot_keys.key)
    # Safe to broadcast: one row per hot key, so at most two per shuffle partition.
    hot_keys_df = (
        lookup_df.where(hot_keys.is_hot).selectExpr(*key, "true AS _crowded").distinct()
    )
    replicated_df = df.join(broadcast(hot_keys_df), key, "left")
    replicated_df = replicated_df.withColumn(
        "_part", hot_keys.every_part(col("_crowded"))
    )
    salted_lookup_df = lookup_df.withColumns(
        {"_part": hot_keys.own_part(lookup_df), "_found": lit(True)}
    )
    like = (df if like is None else like).select(
        *key, hot_keys.every_part().alias("_part")
    )
    joined_df = balanced_join(
        replicated_df, salted_lookup_df, [*key, "_part"], "left", like
    )
    return joined_df.where("_crowded IS NULL OR _found")
