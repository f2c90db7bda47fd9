"""Row predicates built from multiple columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

_SAMPLE_HASH_RANGE = 1 << 53


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def has_null(columns: Sequence[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def is_sampled(key_cols: Sequence[str], fraction: float, seed: int) -> Column:
    """Return a predicate that samples each key with probability ``fraction``.

    Only the key and seed are hashed, so row order, partitioning and retries don't affect the sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    key_hash = pmod(
        xxhash64(lit(seed).cast("bigint"), *key_cols), lit(_SAMPLE_HASH_RANGE)
    )
    return key_hash < int(fraction * _SAMPLE_HASH_RANGE)
