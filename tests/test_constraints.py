from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    CharType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    VarcharType,
)

from orderloom.operators.constraints import (
    TableSpec,
    ValidationResult,
    conform_to_spec,
    validate,
    with_rejection_reason,
)
from orderloom.sources.inline import inline_table
from tests.support import to_multiset

SPEC = TableSpec(
    {"id": IntegerType(), "code": CharType(3), "name": VarcharType(4)}, ("id",)
)
COLUMNS = "id long, code string, name string"
INVALID_ROWS = [
    (1, "ab", "fits    "),
    (2, "abcd", None),
    (3, "a", "longer"),
    (3, "a", "b"),
    (None, "a", "b"),
    (2**31, "a", "b"),
]


def test_validation_counts_violations_by_type(spark):
    result = validate(inline_table(spark, INVALID_ROWS, COLUMNS), SPEC)
    assert result == ValidationResult(6, 4, 1, 1, 3, ("id", "code", "name"))
    assert not result.passed
    assert (
        str(result)
        == "4 bad keys among 6 rows: 1 null, 1 repeated, 3 too wide in id, code, name"
    )


@pytest.mark.parametrize("rows", [[], INVALID_ROWS[:1]])
def test_valid_and_empty_tables_pass_validation(spark, rows):
    result = validate(inline_table(spark, rows, COLUMNS), SPEC)
    assert result == ValidationResult(len(rows), 0, 0, 0, 0, ()) and result.passed


def test_reports_overflowing_column_in_wide_table(spark):
    text_columns = {f"c{i}": VarcharType(1) for i in range(70)}
    df = spark.range(1).selectExpr(
        "id", *(f"'{'xx' if name == 'c66' else 'x'}' {name}" for name in text_columns)
    )
    spec = TableSpec({"id": LongType(), **text_columns}, ("id",))
    assert validate(df, spec).overflowing_columns == ("c66",)


def test_duplicate_key_takes_precedence_over_overflow(spark):
    flagged_df = with_rejection_reason(inline_table(spark, INVALID_ROWS, COLUMNS), SPEC)
    reasons = [None, "too_wide", "repeated_key", "repeated_key", "null_key", "too_wide"]
    assert to_multiset(flagged_df) == to_multiset(
        (*row, reason) for row, reason in zip(INVALID_ROWS, reasons)
    )


def test_conform_to_spec_follows_database_cast_semantics(spark):
    spec = SPEC.with_types(day=DateType(), cost=DecimalType(38, 0))
    row = (Decimal("-2.5"), datetime(2016, 5, 1, 23, 59, 59), 1, "", "fits    ")
    df = inline_table(spark, [row], f"cost decimal(38,7), day timestamp_ntz, {COLUMNS}")
    assert to_multiset(conform_to_spec(df, spec)) == to_multiset(
        [(1, "   ", "fits", date(2016, 5, 1), -3)]
    )


def test_rejects_key_column_missing_from_spec():
    with pytest.raises(ValueError):
        TableSpec({"id": LongType()}, ("other",))
