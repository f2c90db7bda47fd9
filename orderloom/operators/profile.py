"""Compute exact per-column statistics for any DataFrame with a flat schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit, posexplode, when
from pyspark.sql.types import StringType

from orderloom.functions.text import is_blank
from orderloom.operators.reshape import union_by_name
from orderloom.sources.inline import inline_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts, even for empty input.

    String columns also get ``blank_count`` and ``max_length`` (in code points). The input is scanned
    once, and values are counted map-side before the shuffle.
    """
    string_values = array(*(col(name).cast(StringType()) for name in df.columns))
    unpivoted_df = df.select(posexplode(string_values).alias("position", "value"))
    counts_df = unpivoted_df.groupBy("position", "value").agg(count("*").alias("n"))
    zero_counts = [(position, 0) for position in range(len(df.columns))]
    counts_df = union_by_name(
        [counts_df, inline_table(df.sparkSession, zero_counts, "position int, n long")]
    )

    value = col("value")
    position = col("position")
    is_string = position.isin(
        [i for i, field in enumerate(df.schema) if field.dataType == StringType()]
    )
    profile_df = counts_df.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.sum(when(value.isNull(), col("n")).otherwise(0)).alias("null_count"),
        count(value).alias("distinct_count"),
        F.sum(when(is_blank(value), col("n")).otherwise(0)).alias("blank_count"),
        F.max(length(value)).alias("max_length"),
    )
    return profile_df.select(
        lit(df.columns)[position].alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        *(
            when(is_string, col(name)).alias(name)
            for name in ("blank_count", "max_length")
        ),
    )
