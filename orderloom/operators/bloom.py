"""Approximate key membership tests with no false negatives and few false positives.

Implements a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame. Each key
sets eight bits in one 256-bit block, so the filter is built by a grouped ``bit_or`` and applied by a
join. Neither step needs the whole filter in one process.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderloom.functions.predicates import any_of, has_null
from orderloom.functions.sketches import approx_distinct
from orderloom.operators.skew import balanced_join, hash_key, are_keys_hash_compatible

# 16 keys per block costs 2.5 bytes per key and gives a false positive rate of about 0.15%.
KEYS_PER_BLOCK = 16
BROADCAST_LIMIT_BYTES = 64 << 20

_BLOCK = "_block"
_WORDS = ("_word0", "_word1", "_word2", "_word3")
_BYTES_PER_BLOCK = 8 * (1 + len(_WORDS))


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter over ``keys`` with ``block_count`` blocks; ``blocks`` stores the non-empty ones."""

    keys: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys in ``df``. Duplicate and null keys don't increase its size."""
        keys = df.select(*key_cols).where(~has_null(key_cols))
        key_hash = hash_key(keys, key_cols)
        key_count = keys.agg(approx_distinct(key_hash)).first()[0]
        block_count = max(1, math.ceil(key_count / KEYS_PER_BLOCK))
        words = (
            bit_or(mask).alias(word) for word, mask in zip(_WORDS, _bit_masks(key_hash))
        )
        blocks = keys.groupBy(_block(key_hash, block_count).alias(_BLOCK)).agg(*words)
        return cls(keys, blocks, block_count)

    @property
    def size_bytes(self) -> int:
        """An upper bound on the filter's size, including block indices."""
        return self.block_count * _BYTES_PER_BLOCK

    def admit(
        self,
        df: DataFrame,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
        unique: bool = False,
    ) -> DataFrame:
        """Return the rows whose key may be in the filter. Rows sharing a key all pass or all fail.

        A filter of up to ``broadcast_limit`` bytes is broadcast to avoid shuffling ``df``. A larger
        one is joined on block index, with skewed blocks split unless the keys in ``df`` are ``unique``.
        """
        if self.size_bytes <= broadcast_limit:
            return self._screen(df, "left_semi")
        key_cols = self.keys.columns
        key_hash = self._hashed(df)
        probe_df = df.where(~has_null(key_cols)).withColumn(
            _BLOCK, _block(key_hash, self.block_count)
        )
        if unique:
            joined = probe_df.join(self.blocks, _BLOCK)
        else:
            joined = balanced_join(probe_df, self.blocks, [_BLOCK])
        return joined.where(~_has_unset_bit(key_hash)).select(*df.columns)

    def reject(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``admit`` drops. The filter is always broadcast, regardless of size."""
        return self._screen(df, "left_anti")

    def _screen(self, df: DataFrame, how: str) -> DataFrame:
        """Apply the filter with a broadcast semi or anti join.

        With an inner join, Spark would reorder a later exact-match join before it and shuffle all rows.
        """
        key_hash = self._hashed(df)
        in_block = _block(key_hash, self.block_count) == col(_BLOCK)
        might_contain = in_block & ~(
            has_null(self.keys.columns) | _has_unset_bit(key_hash)
        )
        return df.join(broadcast(self.blocks), might_contain, how)

    def _hashed(self, df: DataFrame) -> Column:
        key_cols = self.keys.columns
        if not are_keys_hash_compatible(df, self.keys, key_cols):
            raise ValueError(
                f"{key_cols} must have the summarized types, and no collation"
            )
        return hash_key(df, key_cols)


def _has_unset_bit(key_hash: Column) -> Column:
    return any_of(
        col(word).bitwiseAND(mask) != mask
        for word, mask in zip(_WORDS, _bit_masks(key_hash))
    )


def _block(key_hash: Column, block_count: int) -> Column:
    return pmod(key_hash, lit(block_count))


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return one mask per word, setting two bits chosen by 6-bit slices of a secondary hash."""
    secondary_hash = xxhash64(key_hash)

    def build_bit_mask(index: int) -> Column:
        position = shiftright(secondary_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return [
        build_bit_mask(2 * word).bitwiseOR(build_bit_mask(2 * word + 1))
        for word in range(len(_WORDS))
    ]
