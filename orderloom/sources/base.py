"""Common interface for reading from files, catalog tables and databases."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)

from orderloom.folders import Folder
from orderloom.operators.keyed import semi_join

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


class Source(Protocol):
    """A table that supports full reads, filtered reads and key lookups."""

    def read(self) -> DataFrame:
        """Return all current rows."""

    def stored_columns(self) -> list[str]:
        """Return the columns that exist in the table, regardless of its declared schema."""

    def where(self, condition: Column) -> Source:
        """Return a copy of this source filtered by the condition."""

    def matching(
        self, referencing_df: DataFrame, key_columns: Sequence[str]
    ) -> AbstractContextManager[DataFrame]:
        """Yield the rows whose key is in ``referencing_df``. Read them before the context exits."""


@dataclass(frozen=True)
class SparkSource:
    """A source that Spark scans directly.

    ``load`` is called on every read, so newly added files are picked up. ``inspect`` is a
    cheaper way to open the table when only its columns are needed.
    """

    load: Callable[[], DataFrame]
    inspect: Callable[[], DataFrame] | None = None

    def read(self) -> DataFrame:
        return self.load()

    def stored_columns(self) -> list[str]:
        return (self.inspect or self.load)().columns

    def where(self, condition: Column) -> SparkSource:
        return replace(self, load=lambda: self.load().where(condition))

    @contextmanager
    def matching(
        self, referencing_df: DataFrame, key_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        yield semi_join(self.load(), referencing_df, key_columns)


def dataframe_source(df: DataFrame) -> SparkSource:
    """Wrap an existing DataFrame as a source."""
    return SparkSource(lambda: df)


def parquet_source(spark: SparkSession, path: str, schema: StructType) -> SparkSource:
    """Create a source for a Parquet file or directory, applying ``conform_to_schema``.

    Spark fills declared columns missing from the files with nulls, which a job would write as real
    data. To avoid that, the stored schema is taken from the last file by name, usually the newest.
    """

    def load() -> DataFrame:
        df = spark.read.schema(schema).parquet(path)
        if not (files := df.inputFiles()):
            return df
        last_file = Folder(spark, unquote(max(files)))
        status = last_file.file_system.getFileStatus(last_file.hadoop_path)
        file_schema = _stored_schema(
            spark, last_file.path, status.getModificationTime(), status.getLen()
        )
        return (
            df
            if file_schema == schema
            else conform_to_schema(spark.read.schema(file_schema).parquet(path), schema)
        )

    return SparkSource(load)


def catalog_source(spark: SparkSession, table: str, schema: StructType) -> SparkSource:
    """Create a source for a table or view in the session catalog, in any storage format."""
    return SparkSource(lambda: conform_to_schema(spark.table(table), schema))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns present in ``df``, in schema order and cast to their types.

    A numeric column keeps its stored type if the declared type cannot hold all its digits.
    """
    stored_types = {field.name.lower(): field.dataType for field in df.schema}
    target_types = {
        field.name: _choose_lossless_type(
            stored_types[field.name.lower()], field.dataType
        )
        for field in schema
        if field.name.lower() in stored_types
    }
    return df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in target_types.items())
    )


def _choose_lossless_type(stored: DataType, declared: DataType) -> DataType:
    if not isinstance(stored, NumericType) or not isinstance(
        declared, (IntegralType, DecimalType)
    ):
        return declared
    if not isinstance(stored, (IntegralType, DecimalType)):
        return stored
    (int_digits, scale), (max_int_digits, max_scale) = _get_digit_counts(
        stored
    ), _get_digit_counts(declared)
    if scale > max_scale:
        return stored
    if declared == LongType():
        # IDs stay 64-bit even if the stored column is wider. An out-of-range ID fails the cast.
        return declared
    # An integer type cannot hold every value with as many digits as its maximum.
    fits = (
        int_digits <= max_int_digits
        if isinstance(declared, DecimalType)
        else int_digits < max_int_digits
    )
    return declared if fits else stored


def _get_digit_counts(dtype: IntegralType | DecimalType) -> tuple[int, int]:
    """Return the maximum number of digits before and after the decimal point."""
    if isinstance(dtype, DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    return _INTEGER_DIGITS[dtype.simpleString()], 0


@lru_cache(maxsize=256)
def _stored_schema(spark: SparkSession, file: str, *version: int) -> StructType:
    """Return a file's schema, cached per file version because inference runs a Spark job."""
    return spark.read.parquet(file).schema
