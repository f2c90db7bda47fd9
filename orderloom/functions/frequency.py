"""Compute the mode from counts that are pre-aggregated by group and value.

Spark's built-in ``mode`` buffers all distinct values of a group. These aggregates keep a single
candidate, so they scale to groups of any size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest positive count, breaking ties by lowest value."""
    candidate = struct((-col(count_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull() & (col(count_col) > 0), candidate))[
        "value"
    ]


def mode_count(value_col: str, count_col: str) -> Column:
    """Return the count of the group's most frequent non-null value, or 0 if there is none."""
    return F.max(when(col(value_col).isNotNull(), col(count_col)).otherwise(0))
