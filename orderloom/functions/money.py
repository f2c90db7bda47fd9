"""Exact money arithmetic. Decimals keep totals independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

EXACT_TOTAL_TYPE = DecimalType(38, 7)
ROUNDED_TOTAL_TYPE = DecimalType(38, 0)


def discounted_cost(
    price_col: str = "unitprice",
    quantity_col: str = "qty",
    discount_col: str = "discount",
) -> Column:
    """Return ``price * quantity * (1 - discount)``, or null if any input is null."""
    return col(price_col) * col(quantity_col) * (1 - col(discount_col))


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def round_to_integer(amount: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, to match database rounding."""
    return amount.cast(ROUNDED_TOTAL_TYPE)
