"""Denormalize products, categories and suppliers into a single product lookup."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from orderloom.operators.lookup import join_lookup, prefixed_aliases
from orderloom.operators.skew import set_sampling_source
from orderloom.plans.tables import (
    CATEGORIES,
    PRODUCTS,
    SUPPLIERS,
    OrderSources,
    Sources,
    open_sources,
    build_schema,
)
from orderloom.sources.base import Source, SparkSource
from orderloom.sources.database_source import DatabaseSource

PRODUCT_LOOKUP_SCHEMA = build_schema(
    productid=LongType(), categoryname=StringType(), suppliercontactname=StringType()
)

_PRODUCT_LOOKUP_QUERY = """
SELECT p."productid", c."categoryname", u."contactname" AS "suppliercontactname"
FROM {} p
LEFT JOIN {} c ON p."categoryid" = c."categoryid"
LEFT JOIN {} u ON p."supplierid" = u."supplierid"
"""


def product_dimension(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return every product with its category name and supplier contact.

    Products with no matching category or supplier are kept, with a null in that column. Duplicate
    ids produce one row per combination.
    """
    tables = open_sources(spark, sources)
    products = tables.read(PRODUCTS)
    with_category = join_lookup(
        products,
        tables.read(CATEGORIES),
        "categoryid",
        prefixed_aliases("", "categoryname"),
    )
    supplier_aliases = {"contactname": "suppliercontactname"}
    denormalized = join_lookup(
        with_category,
        tables.read(SUPPLIERS),
        "supplierid",
        supplier_aliases,
        like=products,
    )
    return set_sampling_source(
        denormalized.select(*PRODUCT_LOOKUP_SCHEMA.names), products
    )


def product_lookup(tables: OrderSources) -> Source:
    """Return the denormalized products as a source.

    The joins are pushed down when all three tables are unfiltered sources in the same database.
    """
    sources = [tables[table] for table in (PRODUCTS, CATEGORIES, SUPPLIERS)]
    all_unfiltered_queries = all(
        isinstance(source, DatabaseSource) and not source.conditions
        for source in sources
    )
    if not all_unfiltered_queries or len({source.database for source in sources}) > 1:
        return SparkSource(lambda: product_dimension(tables.spark, tables))
    return replace(
        sources[0],
        query=_PRODUCT_LOOKUP_QUERY.format(*(source.subquery for source in sources)),
        slice_by=["productid"] if sources[0].slice_by else [],
        schema=PRODUCT_LOOKUP_SCHEMA,
    )


PRODUCT_DIMENSION_SQL = """
SELECT productid, categoryname, contactname AS suppliercontactname
FROM src_products
LEFT JOIN src_categories USING (categoryid)
LEFT JOIN src_suppliers USING (supplierid)
"""
