"""Test every report and dataset on the dirty shop data against manually calculated expected rows."""

from datetime import date
from typing import NamedTuple

import pytest

from orderloom.operators.spellings import build_spelling_map
from orderloom.plans import (
    dataset,
    features,
    order_features,
    products,
)
from orderloom.plans.tables import (
    CUSTOMERS,
    EMPLOYEES,
    LINES,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
)
from orderloom.sources.inline import inline_table
from tests.support import to_multiset

LIMA = "Lima" + " " * 20
TOO_WIDE = "x" * 16
MAY = date(2016, 5, 1)


class Example(NamedTuple):
    """Expected values of ``columns`` for all result rows that match the ``where`` predicate."""

    columns: str
    rows: list[tuple]
    where: str = "true"


def test_spelling_map_normalizes_only_case_unicode_form_and_surrounding_whitespace(
    spark,
):
    variants = {
        "Peru": ["Peru ", " peru", "PERU　\n"],
        "Perú": ["PERÚ"],
        "Straße": ["STRASSE"],
        **{name: [] for name in ("Pe\u0001ru", "Pe ru", "にほん", "ニホン")},
    }
    expected = [
        (name, canonical)
        for canonical in variants
        for name in [canonical, *variants[canonical]]
    ]
    df = inline_table(
        spark,
        [[name] for name, _ in expected] + [[canonical] for canonical in variants],
        "name string",
    )
    assert to_multiset(build_spelling_map(df, "name").drop("row_count")) == to_multiset(
        expected
    )
