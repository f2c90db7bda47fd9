"""Referentially consistent subsets of all eight source tables, from a filter on any one of them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderloom.functions.dates import TimestampLike
from orderloom.functions.predicates import is_sampled
from orderloom.operators.cascade import Entity, extract_related
from orderloom.operators.reshape import union_with_labels
from orderloom.plans.tables import (
    CATEGORIES,
    DEFAULT_CUTOFF,
    FOREIGN_KEYS,
    ORDERS,
    RECENT_ORDERS_SQL,
    ForeignKey,
    OrderSources,
    Sources,
    ordered_on_or_after,
    id_column,
    open_sources,
)
from orderloom.sinks.staging import Staging


def get_subset_entities(
    tables: OrderSources,
    root: str,
    condition: Column,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> list[Entity]:
    """Return the filtered root and every table reachable by foreign keys in either direction.

    Each table is visited once, so reaching an order through one line doesn't add its other lines.
    """
    entities = [Entity(root, tables[root].where(condition))]
    for parent in entities:
        for table, column, target in foreign_keys:
            child = {table: target, target: table}.get(parent.name)
            if child is not None and all(child != entity.name for entity in entities):
                entities.append(Entity(child, tables[child], parent.name, [column]))
    return entities


def stage_subset(
    tables: OrderSources, root: str, condition: Column, staging: Staging | None = None
) -> dict[str, DataFrame]:
    """Stage the matching root rows and all related rows, and return them by table name."""
    entities = get_subset_entities(tables, root, condition)
    return extract_related(entities, staging or Staging(tables.spark))


def count_subset_rows(subset: Mapping[str, DataFrame]) -> DataFrame:
    """Count a subset's rows per table and ID, as ``table_name``, ``key_value``, ``row_count``."""
    ids = {
        table: df.select(id_column(table)).toDF("key_value")
        for table, df in subset.items()
    }
    labeled_ids = union_with_labels("table_name", ids)
    return labeled_ids.groupBy("table_name", "key_value").agg(
        count("*").alias("row_count")
    )


def cascade_extract(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage recent orders and all related rows, and return the staged row counts."""
    tables = open_sources(spark, sources)
    return count_subset_rows(
        stage_subset(tables, ORDERS, ordered_on_or_after(cutoff), staging)
    )


def cascade_extract_by_category(
    spark: SparkSession,
    sources: Sources,
    category: str = "Spices",
    staging: Staging | None = None,
) -> DataFrame:
    """Stage one category and all related rows, including customers, and return the row counts."""
    tables = open_sources(spark, sources)
    category_filter = col("categoryname") == category
    return count_subset_rows(stage_subset(tables, CATEGORIES, category_filter, staging))


def cascade_sample(
    spark: SparkSession,
    sources: Sources,
    fraction: float = 0.1,
    seed: int = 0,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage a random sample of orders and all related rows, and return the staged row counts."""
    tables = open_sources(spark, sources)
    sample_filter = is_sampled(["orderid"], fraction, seed)
    return count_subset_rows(stage_subset(tables, ORDERS, sample_filter, staging))


_INVENTORY_SQL = """
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'src_orders' AS table_name, orderid AS key_value FROM kept_orders
    UNION ALL SELECT 'src_lines', orderid FROM kept_lines
    UNION ALL SELECT 'src_customers', custid FROM src_customers
        SEMI JOIN kept_orders USING (custid)
    UNION ALL SELECT 'src_employees', empid FROM src_employees
        SEMI JOIN kept_orders USING (empid)
    UNION ALL SELECT 'src_shippers', shipperid FROM src_shippers
        SEMI JOIN kept_orders USING (shipperid)
    UNION ALL SELECT 'src_products', productid FROM kept_products
    UNION ALL SELECT 'src_categories', categoryid FROM kept_categories
    UNION ALL SELECT 'src_suppliers', supplierid FROM src_suppliers
        SEMI JOIN kept_products USING (supplierid)
)
GROUP BY table_name, key_value
"""

# Expects the root rows in a relation named kept_orders.
SUBSET_OF_KEPT_ORDERS_SQL = f"""
SELECT * FROM (
    WITH kept_lines AS (FROM src_lines SEMI JOIN kept_orders USING (orderid)),
    kept_products AS (FROM src_products SEMI JOIN kept_lines USING (productid)),
    kept_categories AS (FROM src_categories SEMI JOIN kept_products USING (categoryid))
    {_INVENTORY_SQL}
)
"""

CASCADE_EXTRACT_SQL = (
    f"WITH kept_orders AS ({RECENT_ORDERS_SQL}) {SUBSET_OF_KEPT_ORDERS_SQL}"
)

CASCADE_EXTRACT_BY_CATEGORY_SQL = f"""
WITH kept_categories AS (FROM src_categories WHERE categoryname = 'Spices'),
kept_products AS (FROM src_products SEMI JOIN kept_categories USING (categoryid)),
kept_lines AS (FROM src_lines SEMI JOIN kept_products USING (productid)),
kept_orders AS (FROM src_orders SEMI JOIN kept_lines USING (orderid))
{_INVENTORY_SQL}
"""
