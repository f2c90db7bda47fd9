"""Find the most frequent values in a DataFrame, overall or per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    spark_partition_id,
)

# A frequent-items sketch tracking m values has a count error below 3 / m of the total row count.
_SKETCH_ERROR = 3
_MERGE_FAN_IN = 256


def modes_with_ties(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``mode``, ``mode_count`` and ``tied`` (number of values with that count).

    Nulls are ignored, and ties resolve to the smallest value. An all-null group has a null mode and
    zero for both counts. Every step supports partial aggregation, so groups can be of any size.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("mode_count")
    )
    candidates_df = counts_df.groupBy(*group_cols, "mode_count").agg(
        F.min(value_col).alias("mode"), count(value_col).alias("tied")
    )
    return candidates_df.groupBy(*group_cols).agg(
        max_by("mode", "mode_count").alias("mode"),
        F.max("mode_count").alias("mode_count"),
        max_by("tied", "mode_count").alias("tied"),
    )


def top_frequent_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top ``k`` non-null values by count: ``key_value``, ``row_count`` and ``row_share``.

    Ties resolve to the smaller value. ``row_share`` is relative to all rows, including nulls.
    """
    total_count = df.agg(count("*")).scalar()
    grouped = df.where(col(column).isNotNull()).groupBy(col(column).alias("key_value"))
    ranked_df = grouped.agg(count("*").alias("row_count")).orderBy(
        desc("row_count"), "key_value"
    )
    return ranked_df.limit(k).withColumn("row_share", col("row_count") / total_count)


def approx_frequent_values(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Find values in at least ``min_share`` of non-null rows, with ``approx_count`` and ``total_count``.

    There are no false negatives. Counts are accurate to within ``max_error`` of the total, so values
    up to ``2 * max_error`` below the threshold may also be returned. Only fixed-size sketches are
    shuffled, and a two-level merge keeps any one task from receiving a sketch from every other task.
    """
    if not 0 < 2 * max_error < min_share <= 1:
        raise ValueError(
            "max_error must be positive and below half of min_share, at most 1"
        )
    k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = math.ceil(_SKETCH_ERROR / max_error)
    values_df = df.select(col(column).alias("value")).where(col("value").isNotNull())
    sketches_df = values_df.groupBy(
        (spark_partition_id() % _MERGE_FAN_IN).alias("part")
    ).agg(
        expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        expr("count(*) AS n"),
    )
    # Spark cannot combine zero sketches, so group by a constant to get no rows for empty input.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(n) AS n"),
    )
    estimates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {k}))", "n"
    )
    frequent_df = estimates_df.where(col("count") >= (min_share - max_error) * col("n"))
    return frequent_df.toDF(column, "approx_count", "total_count")
