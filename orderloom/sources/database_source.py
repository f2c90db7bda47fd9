"""A database query source with partitioned reads and key lookups pushed down to the database."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderloom.operators.keyed import distinct_keys
from orderloom.operators.skew import balanced_join
from orderloom.sources.base import conform_to_schema
from orderloom.sources.database import Database
from orderloom.sources.dialects import quote, quote_table
from orderloom.sources.slices import choose_boundaries, slice_predicates

log = logging.getLogger(__name__)

SAMPLE_ROWS_PER_SLICE = 200

_SLICEABLE_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType)


@dataclass(frozen=True, eq=False)
class DatabaseSource:
    """A source backed by a ``SELECT`` query that runs in the database.

    With ``slice_by``, the read is range-partitioned on those columns into at most ``slices`` tasks
    (default: ``max_connections``). The columns must be exact numerics, dates or timestamps, may be
    null, and should not change during the read. List a unique column after a skewed one so that
    its hot keys are split too.
    """

    database: Database
    query: str
    slice_by: Sequence[str] = ()
    slices: int | None = None
    schema: StructType | None = None
    conditions: tuple[Column, ...] = ()

    def __post_init__(self):
        if self.slices is not None and self.slices < 1:
            raise ValueError(f"slices must be at least 1, not {self.slices}")

    @classmethod
    def table(cls, database: Database, table: str, **options) -> DatabaseSource:
        return cls(database, f"SELECT * FROM {quote_table(table)}", **options)

    @property
    def subquery(self) -> str:
        """The query wrapped in parentheses, allowing for a trailing semicolon or comment."""
        return f"({self.query.strip().rstrip(';')}\n)"

    def stored_columns(self) -> list[str]:
        return self._stored_schema().names

    def where(self, condition: Column) -> DatabaseSource:
        return replace(self, conditions=(*self.conditions, condition))

    def read(self) -> DataFrame:
        stored_schema = self._stored_schema()
        # JDBC shifts TIMESTAMP_NTZ values by the reader's time zone, so fetch them as strings.
        # Filters still reference the original columns, which preserves predicate pushdown.
        text_aliases = {
            field.name: f"_text{position}"
            for position, field in enumerate(stored_schema)
            if isinstance(field.dataType, TimestampNTZType)
        }
        cast_template = self.database.dialect.timestamp_as_text
        text_columns = "".join(
            f", {cast_template.format(quote(name))} AS {quote(alias)}"
            for name, alias in text_aliases.items()
        )
        predicates = self._slice_predicates(stored_schema)
        raw_df = self._fetch(
            f"SELECT s.*{text_columns} FROM {self.subquery} s", predicates
        )
        timestamp_casts = {
            name: col(alias).cast(TimestampNTZType())
            for name, alias in text_aliases.items()
        }
        df = raw_df.withColumns(timestamp_casts).drop(*text_aliases.values())
        if len(predicates) > self.database.max_connections:
            df = df.coalesce(self.database.max_connections)
        return df if self.schema is None else conform_to_schema(df, self.schema)

    @contextmanager
    def matching(
        self, referencing_df: DataFrame, key_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Upload the join keys to a scratch table so the database returns only matching rows."""
        database = self.database
        keys_df = distinct_keys(referencing_df, key_columns)
        string_columns = [
            f.name for f in keys_df.schema if isinstance(f.dataType, StringType)
        ]
        if string_columns:
            with database.uploaded(keys_df) as key_table:
                df = replace(
                    self, query=self._text_matching_query(key_table, keys_df.schema)
                ).read()
                # The database collation may ignore case and trailing spaces, so recheck in Spark.
                yield balanced_join(df, keys_df, key_columns, "left_semi").select(
                    *df.columns
                )
            return
        columns = {field.name: field.dataType for field in keys_df.schema}
        with database.scratch_table(columns, key_columns) as key_table:
            with database.uploaded(
                keys_df
            ) as staging_table, database.transaction() as transaction:
                transaction.execute(
                    database.copy_sql(staging_table, key_table, columns, distinct=True)
                )
            join_condition = " AND ".join(
                f"k.{quote(name)} = m.{quote(name)}" for name in key_columns
            )
            join_sql = f"SELECT m.* FROM {self.subquery} m JOIN {quote_table(key_table)} k ON {join_condition}"
            yield replace(self, query=join_sql).read()

    def _text_matching_query(self, key_table: str, key_schema: StructType) -> str:
        """Build a semi-join query that compares string keys without truncating them.

        Unbounded text cannot be indexed, so the key table has no index.
        """

        def build_key_expr(field: StructField, alias: str) -> str:
            column = f"{alias}.{quote(field.name)}"
            if isinstance(field.dataType, StringType):
                return f"CAST({column} AS {self.database.dialect.comparable_text_type})"
            return (
                self.database.uploaded_value(column, field.dataType)
                if alias == "k"
                else column
            )

        join_condition = " AND ".join(
            f"{build_key_expr(field, 'k')} = {build_key_expr(field, 'm')}"
            for field in key_schema
        )
        lookup_sql = f"SELECT 1 FROM {quote_table(key_table)} k WHERE {join_condition}"
        return f"SELECT m.* FROM {self.subquery} m WHERE EXISTS ({lookup_sql})"

    def _stored_schema(self) -> StructType:
        return self.database.query(f"SELECT * FROM {self.subquery} s").schema

    def _fetch(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        df = self.database.query(sql, predicates)
        return reduce(lambda acc, condition: acc.where(condition), self.conditions, df)

    def _slice_predicates(self, schema: StructType) -> list[str]:
        """Build partition predicates from quantiles of a database-side sample of ``slice_by``."""
        dialect = self.database.dialect
        num_slices = self.slices or self.database.max_connections
        for name in self.slice_by:
            if name not in schema.names or not isinstance(
                schema[name].dataType, _SLICEABLE_TYPES
            ):
                raise ValueError(
                    f"{name!r} is no exact number, date or timestamp of the query"
                )
        if not self.slice_by and num_slices > 1:
            log.warning("without slice_by, one task reads all of %s", self.query)
        if not self.slice_by or num_slices == 1:
            return []
        sample = self._sample(SAMPLE_ROWS_PER_SLICE * num_slices)
        return slice_predicates(
            self.slice_by, choose_boundaries(sample, num_slices), dialect
        )

    def _sample(self, target_size: int) -> list[tuple]:
        """Sample the ``slice_by`` columns from about ``target_size`` rows that pass the filters.

        The database can only count the unfiltered rows. If the filters leave too small a sample,
        its size is used to estimate their selectivity and resample with a larger fraction.
        """
        dialect = self.database.dialect
        with self.database.transaction() as transaction:
            row_count = transaction.number(
                f"SELECT {dialect.count_rows} FROM {self.subquery} s"
            )
        fraction = target_size / max(row_count, 1)
        while True:
            sampled_df = self._fetch(
                f"SELECT * FROM {self.subquery} s WHERE {dialect.random} < {fraction:E}"
            )
            sample = (
                sampled_df.select(*self.slice_by).orderBy(rand()).take(2 * target_size)
            )
            if fraction >= 1 or 2 * len(sample) >= target_size:
                return list(map(tuple, sample))
            fraction *= target_size / (len(sample) + 1)
