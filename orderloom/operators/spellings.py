"""Map spelling variants of a name to a canonical spelling."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, regexp_replace

from orderloom.functions.frequency import most_frequent


def build_spelling_map(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value with its ``standard_spelling`` and its own ``row_count``.

    Values are variants of the same name if they differ only in case, Unicode form or surrounding
    whitespace. The standard spelling is the most frequent variant, with ties going to the smallest.
    Spark has no Unicode normalization, so a pandas UDF handles it, on the distinct values only.
    """

    @pandas_udf("string")
    def normalize_text(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD").str.casefold().str.normalize("NFD")

    counts_df = df.where(col(column).isNotNull()).groupBy(column).count()
    trimmed = regexp_replace(column, r"(?U)\A\s+|\s+\z", "")
    # Mark the UDF nondeterministic so the join's null check does not push it below the aggregation.
    normalized_df = counts_df.withColumn(
        "_name", normalize_text.asNondeterministic()(trimmed)
    )
    canonical_df = normalized_df.groupBy("_name").agg(
        most_frequent(column, "count").alias("standard_spelling")
    )
    mapping_df = normalized_df.join(canonical_df, "_name")
    return mapping_df.select(
        column, "standard_spelling", col("count").alias("row_count")
    )
