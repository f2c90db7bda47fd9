"""A Parquet table partitioned by month, with support for overwriting individual partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.folders import Folder
from orderloom.sources.inline import empty_table


class MonthlyTable:
    """A table partitioned by ``month_column``, which holds the first day of the month."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, month_column: str
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._month = month_column

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return empty_table(self._folder.spark, self._schema)
        return self._folder.read(self._schema).select(*self._schema.names)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._replace(
            df, [n for n in self._folder.names() if n.startswith(f"{self._month}=")]
        )

    def replace_months(self, df: DataFrame, months: Sequence[date]) -> None:
        """Overwrite the given months' partitions, emptying any that have no rows in ``df``.

        Other partitions are left untouched. Rerun to recover from a failure.
        """
        filtered_df = df.where(col(self._month).isin(list(months)))
        self._replace(
            filtered_df, [f"{self._month}={month.isoformat()}" for month in months]
        )

    def _replace(self, df: DataFrame, partition_folders: Sequence[str]) -> None:
        existing_files = {
            name: (self._folder / name).names() for name in partition_folders
        }
        # Rebalance so that a small month is written as one file and a large one is split across tasks.
        rebalanced_df = df.select(*self._schema.names).hint("rebalance", self._month)
        writer = rebalanced_df.write.partitionBy(self._month).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._folder.path)
        # Dynamic partition overwrite skips months with no rows, so clear their stale files.
        for name, files in existing_files.items():
            if files and (self._folder / name).names() == files:
                (self._folder / name).write(rebalanced_df.limit(0).drop(self._month))
