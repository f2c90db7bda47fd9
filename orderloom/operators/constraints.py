"""Enforce column types and key constraints in Spark before writing to a destination."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    CharType,
    DataType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from orderloom.functions.predicates import any_of, has_null, is_true
from orderloom.functions.text import exceeds_width, fit_width, needs_trimming
from orderloom.operators.reshape import aggregate_to_rows
from orderloom.operators.skew import balanced_join

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
TOO_WIDE = "too_wide"


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns and primary key. Text uses ``VarcharType`` or ``CharType``."""

    columns: dict[str, DataType]
    key: tuple[str, ...]

    def __post_init__(self):
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(
                f"the key {self.key} must name one or more of {list(self.columns)}"
            )

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each CHAR or VARCHAR column, in code points."""
        char_types = (CharType, VarcharType)
        return {
            name: dtype.length
            for name, dtype in self.columns.items()
            if isinstance(dtype, char_types)
        }

    @property
    def schema(self) -> StructType:
        """The Spark schema, with CHAR and VARCHAR columns mapped to ``StringType``."""
        dtypes = {**self.columns, **dict.fromkeys(self.widths, StringType())}
        return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])

    def with_types(self, **dtypes: DataType) -> TableSpec:
        """Return a copy of the spec with the given columns added or their types overridden."""
        return TableSpec({**self.columns, **dtypes}, self.key)

    def without(self, *names: str) -> TableSpec:
        return TableSpec(
            {name: dtype for name, dtype in self.columns.items() if name not in names},
            self.key,
        )

    def overflows(self, name: str) -> Column:
        """Return whether the column's value does not fit its declared type. Never null."""
        value = col(name)
        if name in self.widths:
            return is_true(exceeds_width(value, self.widths[name]))
        return value.isNotNull() & value.try_cast(self.columns[name]).isNull()

    def stored(self, name: str) -> Column:
        """Convert the column to its declared type. Assumes the value does not overflow."""
        dtype = self.columns[name]
        if name in self.widths:
            return fit_width(col(name), dtype.length, isinstance(dtype, CharType))
        return col(name).cast(dtype)


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating against a ``TableSpec``. Violations are counted by distinct key."""

    row_count: int
    bad_keys: int
    null_keys: int
    repeated_keys: int
    overflowing_keys: int
    overflowing_columns: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return self.bad_keys == 0

    def __str__(self) -> str:
        if self.passed:
            return f"{self.row_count} valid rows"
        columns_suffix = (
            f" in {', '.join(self.overflowing_columns)}"
            if self.overflowing_columns
            else ""
        )
        return (
            f"{self.bad_keys} bad keys among {self.row_count} rows: {self.null_keys} null, "
            f"{self.repeated_keys} repeated, {self.overflowing_keys} too wide{columns_suffix}"
        )


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast valid rows to the spec: drop the time from dates, round numbers, truncate and pad text."""
    return df.select(*(spec.stored(name).alias(name) for name in spec.columns))


def validate(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Check key and column size constraints in one pass, shuffling little more than the keys."""
    # Overflow bitmasks keep shuffled rows narrow: one bit per column, 63 columns per bigint.
    names = list(spec.columns)
    columns_by_mask = {
        f"_faults{start}": names[start : start + 63]
        for start in range(0, len(names), 63)
    }
    mask_aggs = [
        bit_or(
            sum(
                spec.overflows(name).cast("bigint") * (1 << bit)
                for bit, name in enumerate(columns)
            )
        ).alias(mask_col)
        for mask_col, columns in columns_by_mask.items()
    ]
    key_stats_df = df.groupBy(*spec.key).agg(count("*").alias("_copies"), *mask_aggs)
    has_null_key = has_null(spec.key)
    is_duplicate = col("_copies") > 1
    has_overflow = any_of(col(mask_col) != 0 for mask_col in columns_by_mask)
    *counts, masks = key_stats_df.agg(
        coalesce(F.sum("_copies"), lit(0)),
        count_if(has_null_key | is_duplicate | has_overflow),
        count_if(has_null_key),
        count_if(is_duplicate),
        count_if(has_overflow),
        array(*(coalesce(bit_or(mask_col), lit(0)) for mask_col in columns_by_mask)),
    ).first()
    overflowing_columns = tuple(
        name
        for mask, columns in zip(masks, columns_by_mask.values())
        for bit, name in enumerate(columns)
        if mask >> bit & 1
    )
    return ValidationResult(*counts, overflowing_columns)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key, with the key, ``violation`` and ``row_count``."""
    return key_violations_from_counts(
        df.groupBy(*key).agg(count("*").alias("row_count")), key
    )


def key_violations_from_counts(counts_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``find_key_violations``, for input already aggregated to one ``row_count`` per key."""
    violation = when(has_null(key), NULL_KEY).when(col("row_count") > 1, DUPLICATE_KEY)
    flagged_df = counts_df.select(*key, violation.alias("violation"), "row_count")
    return flagged_df.where(col("violation").isNotNull())


def with_rejection_reason(
    df: DataFrame, spec: TableSpec, violations_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column naming the constraint each row violates, or null for valid rows.

    A staged ``violations_df`` has a known size, so a small set of key violations can be broadcast
    to avoid shuffling ``df``.
    """
    violations_df = (
        find_key_violations(df, spec.key) if violations_df is None else violations_df
    )
    invalid_keys_df = violations_df.select(*spec.key, "violation")
    has_overflow = any_of(spec.overflows(name) for name in spec.columns)
    reason = coalesce(
        when(has_null(spec.key), NULL_KEY),
        col("violation"),
        when(has_overflow, TOO_WIDE),
    )
    flagged_df = balanced_join(df, invalid_keys_df, spec.key, "left")
    return flagged_df.select(*df.columns, reason.alias("reason"))


def limit_report(
    df: DataFrame, spec: TableSpec, columns: Sequence[str], label: str
) -> DataFrame:
    """Count, per column, the values that overflow and those that only lose trailing spaces.

    ``first_<label>`` is the minimum value of the ``label`` column among the overflowing rows.
    """

    def summarize_column(name: str) -> Column:
        width = spec.widths.get(name)
        is_trimmed = lit(False) if width is None else needs_trimming(col(name), width)
        return struct(
            lit(name).alias("column_name"),
            count_if(spec.overflows(name)).alias("violation_count"),
            count_if(is_trimmed).alias("trimmed_count"),
            F.min(when(spec.overflows(name), col(label))).alias(f"first_{label}"),
        )

    return aggregate_to_rows(df, map(summarize_column, columns))


def conversion_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count, per column, the values that fit the declared type and those altered by conversion."""

    def summarize_column(name: str) -> Column:
        converted = when(~spec.overflows(name), spec.stored(name))
        round_tripped = converted.try_cast(df.schema[name].dataType)
        return struct(
            lit(name).alias("column_name"),
            count(converted).alias("stored_count"),
            count_if(round_tripped != col(name)).alias("changed_count"),
        )

    return aggregate_to_rows(df, map(summarize_column, spec.columns))
