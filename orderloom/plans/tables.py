"""Schemas, foreign keys and locations of the wholesaler's eight source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderloom.concurrency import run_concurrently
from orderloom.functions.dates import TimestampLike, timestamp_literal
from orderloom.sources.base import Source, SparkSource, parquet_source

DEFAULT_CUTOFF = "20160501"

ORDERS = "src_orders"
LINES = "src_lines"
CUSTOMERS = "src_customers"
EMPLOYEES = "src_employees"
SHIPPERS = "src_shippers"
PRODUCTS = "src_products"
CATEGORIES = "src_categories"
SUPPLIERS = "src_suppliers"

_ID = LongType()
_TEXT = StringType()
_DAY = DateType()
_MOMENT = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    ORDERS: build_schema(
        orderid=_ID,
        custid=_ID,
        empid=_ID,
        orderdate=_MOMENT,
        shipperid=_ID,
        shipcountry=_TEXT,
        recordedat=_MOMENT,
    ),
    LINES: build_schema(
        orderid=_ID,
        productid=_ID,
        unitprice=DecimalType(19, 4),
        qty=ShortType(),
        discount=DecimalType(4, 3),
        recordedat=_MOMENT,
    ),
    CUSTOMERS: build_schema(
        custid=_ID, companyname=_TEXT, contactname=_TEXT, city=_TEXT
    ),
    EMPLOYEES: build_schema(
        empid=_ID, firstname=_TEXT, birthdate=_DAY, hiredate=_DAY, mgrid=_ID
    ),
    SHIPPERS: build_schema(shipperid=_ID, phone=_TEXT),
    PRODUCTS: build_schema(productid=_ID, categoryid=_ID, supplierid=_ID),
    CATEGORIES: build_schema(categoryid=_ID, categoryname=_TEXT),
    SUPPLIERS: build_schema(supplierid=_ID, contactname=_TEXT),
}

# Each table's change log; see ``operators.changes`` for the row semantics.
CHANGE_LOGS = {
    ORDERS: "src_order_changes",
    LINES: "src_line_changes",
    CUSTOMERS: "src_customer_changes",
    EMPLOYEES: "src_employee_changes",
    SHIPPERS: "src_shipper_changes",
    PRODUCTS: "src_product_changes",
    CATEGORIES: "src_category_changes",
    SUPPLIERS: "src_supplier_changes",
}

ALL_SCHEMAS = SCHEMAS | {
    change_log: build_schema(
        changeid=_ID,
        **{
            field.name: field.dataType
            for field in SCHEMAS[table]
            if field.name != "recordedat"
        },
        deleted=BooleanType(),
        recordedat=_MOMENT,
    )
    for table, change_log in CHANGE_LOGS.items()
}

# Columns that only some jobs need; the daily refresh does not require them.
OPTIONAL_COLUMNS = ("recordedat", "mgrid")


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` in ``table`` to the column of the same name in ``target``."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey(ORDERS, "custid", CUSTOMERS),
    ForeignKey(ORDERS, "empid", EMPLOYEES),
    ForeignKey(ORDERS, "shipperid", SHIPPERS),
    ForeignKey(LINES, "orderid", ORDERS),
    ForeignKey(LINES, "productid", PRODUCTS),
    ForeignKey(PRODUCTS, "categoryid", CATEGORIES),
    ForeignKey(PRODUCTS, "supplierid", SUPPLIERS),
)


def id_column(table: str) -> str:
    """Return a table's lookup key, which is its first column."""
    return SCHEMAS[table].names[0]


def get_core_columns(table: str) -> list[str]:
    """Return the columns that the daily refresh reads from a table."""
    return [name for name in SCHEMAS[table].names if name not in OPTIONAL_COLUMNS]


def ordered_on_or_after(cutoff: TimestampLike | None) -> Column:
    """Match orders dated on or after the cutoff. None matches all orders, even with a null date."""
    return (
        lit(True) if cutoff is None else col("orderdate") >= timestamp_literal(cutoff)
    )


def recorded_before(end: TimestampLike) -> Column:
    return col("recordedat") < timestamp_literal(end)


@dataclass(frozen=True)
class OrderSources:
    """The source of each table. A job needs sources only for the tables that it reads."""

    spark: SparkSession
    tables: Mapping[str, Source]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> OrderSources:
        """Create sources for tables stored as ``<folder>/<table>.parquet``."""
        paths = {
            table: f"{str(folder).rstrip('/')}/{table}.parquet" for table in ALL_SCHEMAS
        }
        return cls(
            spark, {t: parquet_source(spark, paths[t], ALL_SCHEMAS[t]) for t in paths}
        )

    def __getitem__(self, table: str) -> Source:
        def raise_missing_source() -> DataFrame:
            raise ValueError(f"no source is given for {table}")

        return self.tables.get(table) or SparkSource(raise_missing_source)

    def read(self, table: str) -> DataFrame:
        return self[table].read()

    def orders_from(self, cutoff: TimestampLike | None) -> DataFrame:
        return self[ORDERS].where(ordered_on_or_after(cutoff)).read()

    def replacing(self, overrides: Mapping[str, Source]) -> OrderSources:
        """Return a copy with the sources of the given tables overridden."""
        return OrderSources(self.spark, {**self.tables, **overrides})

    def as_of(self, end: TimestampLike | None) -> OrderSources:
        """Filter orders and lines to those recorded before ``end``. Lookup tables are unversioned."""
        if end is None:
            return self
        return self.replacing(
            {t: self[t].where(recorded_before(end)) for t in (ORDERS, LINES)}
        )

    def check_columns(
        self, tables: Iterable[str] = SCHEMAS, also: Iterable[str] = ()
    ) -> None:
        """Raise if a table is missing a core column, or an optional column listed in ``also``.

        This fails fast; otherwise a job could spend hours on other tables before hitting the error.
        """
        tables, ignored_columns = list(tables), set(OPTIONAL_COLUMNS).difference(also)
        stored_columns = run_concurrently(
            self.spark, (self[table].stored_columns for table in tables)
        )
        for table, columns in zip(tables, stored_columns):
            missing = (
                set(SCHEMAS[table].names)
                - ignored_columns
                - {name.lower() for name in columns}
            )
            if missing:
                raise ValueError(
                    f"{table} lacks the columns {', '.join(sorted(missing))}"
                )


Sources = OrderSources | str


def open_sources(spark: SparkSession, sources: Sources) -> OrderSources:
    """Return an ``OrderSources`` unchanged, or create one from a folder of Parquet tables."""
    if isinstance(sources, OrderSources):
        return sources
    return OrderSources.from_folder(spark, sources)


RECENT_ORDERS_SQL = "SELECT * FROM src_orders WHERE orderdate >= TIMESTAMP '2016-05-01'"

RECENT_LINES_SQL = f"""
SELECT * FROM src_lines WHERE orderid IN (SELECT orderid FROM ({RECENT_ORDERS_SQL}))
"""
