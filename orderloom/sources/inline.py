"""Build small DataFrames from literal rows.

The rows are embedded in the query plan, so Spark knows their size and needs no Python worker.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """A table of the given rows; ``columns`` is DDL text such as ``"n int, s string"``."""
    schema = StructType.fromDDL(schema_ddl)
    if not rows:
        return empty_table(spark, schema)
    if any(len(row) != len(schema) for row in rows):
        raise ValueError(f"every row needs one value for each of {schema.names}")
    column_values = [list(column) for column in zip(*rows)]
    return spark.createDataFrame(
        pa.table(column_values, schema=to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(lit(None).cast(schema).alias("row")).select("row.*")
