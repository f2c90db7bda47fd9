"""The order dataset: one denormalized row per order, with features and dimension attributes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    CharType,
    DateType,
    LongType,
    TimestampNTZType,
    VarcharType,
)

from orderloom.concurrency import run_concurrently
from orderloom.folders import new_scratch_path
from orderloom.functions.dates import TimestampLike
from orderloom.functions.money import (
    EXACT_TOTAL_TYPE,
    ROUNDED_TOTAL_TYPE,
    discounted_cost,
)
from orderloom.functions.predicates import is_true
from orderloom.operators.cascade import extract_related
from orderloom.operators.constraints import TableSpec
from orderloom.operators.lookup import join_lookup, prefixed_aliases
from orderloom.operators.sizes import is_safe_to_broadcast, is_small
from orderloom.operators.skew import (
    balanced_join,
    repartition_unless_skewed,
    group_by_key,
)
from orderloom.plans.extracts import Stage, open_staging, get_refresh_entities
from orderloom.plans.order_features import (
    CHOSEN_FEATURES_SQL,
    COST_SQL,
    ORDER_FEATURES_SQL,
    order_features,
    order_totals,
    read_orders_and_lines,
)
from orderloom.plans.products import PRODUCT_DIMENSION_SQL, product_lookup
from orderloom.plans.tables import (
    CUSTOMERS,
    DEFAULT_CUTOFF,
    EMPLOYEES,
    ORDERS,
    RECENT_ORDERS_SQL,
    SHIPPERS,
    OrderSources,
    Sources,
    id_column,
    open_sources,
)
from orderloom.sinks.parquet_table import LoadFolders
from orderloom.sinks.staging import Staging, scratch_staging
from orderloom.sources.base import Source, SparkSource, dataframe_source
from orderloom.sources.inline import inline_table

# Destination table schema: column order, types, widths and primary key.
DESTINATION_SPEC = TableSpec(
    {
        "orderid": LongType(),
        "orderdate": DateType(),
        "shipcountry": VarcharType(15),
        "totalcost": ROUNDED_TOTAL_TYPE,
        "topproductcategoryname": VarcharType(15),
        "topproductsuppliercontactname": VarcharType(30),
        "shipperphone": CharType(24),
        "custcompanyname": VarcharType(40),
        "custcontactname": VarcharType(30),
        "custcity": VarcharType(15),
        "empfirstname": CharType(10),
        "empbirthdate": DateType(),
        "emphiredate": DateType(),
    },
    key=("orderid",),
)

# The same columns before loading truncates timestamps to dates and rounds totals.
DATASET_SPEC = DESTINATION_SPEC.with_types(
    orderdate=TimestampNTZType(), totalcost=EXACT_TOTAL_TYPE
)

# An order's dimension tables, in the argument order of ``join_order_dimensions``.
ORDER_DIMENSIONS = (SHIPPERS, CUSTOMERS, EMPLOYEES)

# Columns selected from each dimension, mapped to their aliases in the dataset.
ORDER_DIMENSION_ATTRIBUTES = {
    SHIPPERS: prefixed_aliases("shipper", "phone"),
    EMPLOYEES: prefixed_aliases("emp", "firstname", "birthdate", "hiredate"),
    CUSTOMERS: prefixed_aliases("cust", "companyname", "contactname", "city"),
}
TOP_PRODUCT_ATTRIBUTES = prefixed_aliases(
    "topproduct", "categoryname", "suppliercontactname"
)

# Columns that do not depend on order lines.
ENRICHED_COLUMNS = [
    n for n in DATASET_SPEC.columns if not n.startswith(("totalcost", "topproduct"))
]


class Lookups(NamedTuple):
    """Lookup tables used to enrich orders. ``products`` is the denormalized product lookup."""

    shippers: DataFrame
    customers: DataFrame
    employees: DataFrame
    products: DataFrame


def read_full_lookups(tables: OrderSources) -> Lookups:
    return Lookups(*map(tables.read, ORDER_DIMENSIONS), product_lookup(tables).read())


def join_order_dimensions(
    orders: DataFrame,
    shippers: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the attributes of each order's shipper, customer and employee.

    Broadcastable lookups are joined last to avoid shuffling their attributes.
    """
    like = orders if like is None else like
    lookups = dict(zip(ORDER_DIMENSIONS, (shippers, customers, employees)))
    columns = [
        *orders.columns,
        *(
            name
            for aliases in ORDER_DIMENSION_ATTRIBUTES.values()
            for name in aliases.values()
        ),
    ]

    def is_broadcastable(table: str) -> bool:
        return is_safe_to_broadcast(
            lookups[table].select(id_column(table), *ORDER_DIMENSION_ATTRIBUTES[table])
        )

    for table in sorted(ORDER_DIMENSION_ATTRIBUTES, key=is_broadcastable):
        orders = join_lookup(
            orders,
            lookups[table],
            id_column(table),
            ORDER_DIMENSION_ATTRIBUTES[table],
            like,
        )
    return orders.select(*columns)


def join_top_product(
    featured: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replace ``topproductid`` with the product's attributes, sampling ``lines`` for hot keys."""
    with_join_key = featured.withColumnRenamed("topproductid", "productid")
    return join_lookup(
        with_join_key, products, "productid", TOP_PRODUCT_ATTRIBUTES, lines
    ).drop("productid")


def assemble_dataset(
    orders: DataFrame, features: DataFrame, lookups: Lookups, lines: DataFrame
) -> DataFrame:
    """Build dataset rows for orders that have features, i.e. at least one order line.

    Nothing is rounded, padded or rejected here. ``lines`` is only sampled for hot product keys.
    """
    with_top_product = join_top_product(
        orders.join(features, "orderid"), lookups.products, lines
    )
    enriched = join_order_dimensions(
        with_top_product, lookups.shippers, lookups.customers, lookups.employees, orders
    )
    return enriched.select(*DATASET_SPEC.columns)


def prefilter_lookups(
    staging: Staging, *references: tuple[Source, DataFrame, str]
) -> list[DataFrame]:
    """Return at least the referenced rows for each (source, referencing DataFrame, join key).

    A batch uses few rows of a large lookup, so only those are staged. Only small files are read
    in full.
    """

    def prefilter(source: Source, referencing_df: DataFrame, key: str) -> DataFrame:
        if isinstance(source, SparkSource):
            if is_small(full_df := source.read()):
                return full_df
            # Reading a joined lookup samples its tables, so reuse the DataFrame.
            source = dataframe_source(full_df)
        with source.matching(referencing_df, [key]) as matched_df:
            return staging.write(key, matched_df)

    return run_concurrently(
        staging.spark, (partial(prefilter, *reference) for reference in references)
    )


def get_dimension_references(
    tables: OrderSources, orders: DataFrame
) -> list[tuple[Source, DataFrame, str]]:
    return [(tables[table], orders, id_column(table)) for table in ORDER_DIMENSIONS]


@contextmanager
def described_batch(tables: OrderSources, featured: DataFrame) -> Iterator[DataFrame]:
    """Join all lookups to orders with features. Write the result before the context exits."""
    with scratch_staging(tables.spark) as staging:
        featured = staging.write(
            "Featured", featured.withColumn("productid", col("topproductid"))
        )
        *dimensions, products = prefilter_lookups(
            staging,
            *get_dimension_references(tables, featured),
            (product_lookup(tables), featured, "productid"),
        )
        with_top_product = join_lookup(
            featured, products, "productid", TOP_PRODUCT_ATTRIBUTES
        )
        yield join_order_dimensions(
            with_top_product.drop("productid"), *dimensions, like=featured
        )


@contextmanager
def assembled_batch(
    tables: OrderSources, orders: DataFrame, features: DataFrame
) -> Iterator[DataFrame]:
    """Yield the dataset rows for a batch of orders. Write them before the context exits."""
    with described_batch(tables, orders.join(features, "orderid")) as enriched:
        yield enriched.select(*DATASET_SPEC.columns)


def order_dataset(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the order dataset as one lazy plan over the sources, for analysis without staging."""
    tables = open_sources(spark, sources)
    orders, lines = read_orders_and_lines(tables, cutoff)
    return assemble_dataset(
        orders, order_features(lines, orders=orders), read_full_lookups(tables), lines
    )


def enrich_orders(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Add shipper, customer and employee attributes to recent orders, even those without lines."""
    tables = open_sources(spark, sources)
    enriched = join_order_dimensions(
        tables.orders_from(cutoff), *map(tables.read, ORDER_DIMENSIONS)
    )
    return enriched.select(*ENRICHED_COLUMNS)


def compute_staged_order_totals(staging: Staging) -> DataFrame:
    """Compute ``order_totals`` from the staged lines, avoiding a shuffle if they are bucketed."""
    lines = staging.read(Stage.LINES)
    if staging.is_bucketed(Stage.LINES):
        return order_totals(lines)
    return group_by_key(lines, ["orderid"], order_totals)


def stage_dataset(staging: Staging) -> DataFrame:
    """Build the dataset from the six staged extracts and stage it."""
    lookup_stages = (Stage.SHIPPERS, Stage.CUSTOMERS, Stage.EMPLOYEES, Stage.PRODUCTS)
    orders = staging.read(Stage.ORDERS)
    lines = staging.read(Stage.LINES)
    features = order_features(
        lines, narrowed=staging.is_bucketed(Stage.LINES), orders=orders
    )
    dataset = assemble_dataset(
        orders, features, Lookups(*map(staging.read, lookup_stages)), lines
    )
    return staging.write(Stage.DATASET, dataset)


def build_order_dataset(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike | None = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage any missing extracts, then build and stage the order dataset."""
    staging = staging or open_staging(spark, cutoff)
    entities = get_refresh_entities(open_sources(spark, sources), cutoff)
    extract_related(entities, staging, reuse_finished=True)
    return stage_dataset(staging)


def order_lines(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return recent order lines with their cost, product attributes and order features."""
    tables = open_sources(spark, sources)
    orders, lines = read_orders_and_lines(tables, cutoff)
    orders_with_features = orders.select("orderid", "orderdate", "shipcountry").join(
        order_features(lines, orders=orders).drop("line_count"), "orderid"
    )
    line_costs = lines.select("orderid", "productid", discounted_cost().alias("cost"))
    # Match the feature aggregation's partitioning so both share a single shuffle of the lines.
    partitioned_lines = repartition_unless_skewed(
        line_costs, ["orderid"], like=lines, partners=[orders]
    )
    enriched = join_lookup(
        balanced_join(partitioned_lines, orders_with_features, ["orderid"], like=lines),
        product_lookup(tables).read(),
        "productid",
        prefixed_aliases("", "categoryname", "suppliercontactname"),
        like=lines,
    )
    return enriched.select(
        *("orderid", "orderdate", "shipcountry", "productid", "categoryname"),
        *("suppliercontactname", "cost", "totalcost"),
        is_true(col("productid") == col("topproductid")).alias("is_top_product"),
    )


def order_line_dataset(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Write the line-level dataset, replacing any previous version, and read it back."""
    dataset = order_lines(spark, sources, cutoff)
    path = path or new_scratch_path(spark, "order-lines")
    return LoadFolders(spark, path, dataset.schema).replace(dataset)


def inline_values_lookup(
    spark: SparkSession,
    sources: Sources,
    rows: Sequence[Sequence] = ((1, "a"), (2, "b"), (3, "c")),
    columns: str = "n int, s string",
) -> DataFrame:
    """Label every order from an inline lookup table, joining its first column to ``shipperid``."""
    labels = inline_table(spark, rows, columns)
    key, *attributes = labels.columns
    orders = open_sources(spark, sources).read(ORDERS).select("orderid", "shipperid")
    labels = labels.withColumnRenamed(key, "shipperid")
    return join_lookup(orders, labels, "shipperid", prefixed_aliases("", *attributes))


_DIMENSION_COLUMNS_SQL = """
    s.phone AS shipperphone,
    c.companyname AS custcompanyname, c.contactname AS custcontactname, c.city AS custcity,
    e.firstname AS empfirstname, e.birthdate AS empbirthdate, e.hiredate AS emphiredate
"""

_DIMENSION_JOINS_SQL = """
LEFT JOIN src_shippers s USING (shipperid)
LEFT JOIN src_customers c USING (custid)
LEFT JOIN src_employees e USING (empid)
"""

# Reads orders and lines from relations called chosen_orders and chosen_lines.
CHOSEN_DATASET_SQL = f"""
SELECT orderid, orderdate, shipcountry, totalcost,
    p.categoryname AS topproductcategoryname,
    p.suppliercontactname AS topproductsuppliercontactname, {_DIMENSION_COLUMNS_SQL}
FROM chosen_orders
JOIN ({CHOSEN_FEATURES_SQL}) USING (orderid)
LEFT JOIN ({PRODUCT_DIMENSION_SQL}) p ON p.productid = topproductid {_DIMENSION_JOINS_SQL}
"""

ORDER_DATASET_SQL = f"""
WITH chosen_orders AS ({RECENT_ORDERS_SQL}), chosen_lines AS (FROM src_lines) {CHOSEN_DATASET_SQL}
"""

WHOLE_HISTORY_DATASET_SQL = f"""
WITH chosen_orders AS (FROM src_orders), chosen_lines AS (FROM src_lines) {CHOSEN_DATASET_SQL}
"""

ENRICH_ORDERS_SQL = f"""
SELECT orderid, orderdate, shipcountry, {_DIMENSION_COLUMNS_SQL}
FROM ({RECENT_ORDERS_SQL}) {_DIMENSION_JOINS_SQL}
"""

ORDER_LINE_DATASET_SQL = f"""
SELECT orderid, orderdate, shipcountry, productid, categoryname, suppliercontactname,
       {COST_SQL} AS cost, totalcost, coalesce(productid = topproductid, false) AS is_top_product
FROM src_lines
JOIN ({RECENT_ORDERS_SQL}) USING (orderid)
JOIN ({ORDER_FEATURES_SQL}) USING (orderid)
LEFT JOIN ({PRODUCT_DIMENSION_SQL}) USING (productid)
"""

INLINE_VALUES_LOOKUP_SQL = """
SELECT orderid, shipperid, CASE shipperid WHEN 1 THEN 'a' WHEN 2 THEN 'b' WHEN 3 THEN 'c' END AS s
FROM src_orders
"""
