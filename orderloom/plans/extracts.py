"""Extract steps for a refresh: recent orders first, then only the rows related to them.

Each extract can run independently as a scheduler task. Given a run's ``staging``, it reuses any
upstream extracts already staged there and overwrites its own output.
"""

from collections.abc import Sequence
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from orderloom.folders import Folder, new_scratch_path
from orderloom.functions.dates import TimestampLike, parse_moment
from orderloom.operators.cascade import Entity, extract_entity, extract_related, lineage
from orderloom.operators.closure import follow_references
from orderloom.plans.products import PRODUCT_DIMENSION_SQL, product_lookup
from orderloom.plans.tables import (
    CUSTOMERS,
    DEFAULT_CUTOFF,
    EMPLOYEES,
    LINES,
    ORDERS,
    RECENT_LINES_SQL,
    RECENT_ORDERS_SQL,
    SHIPPERS,
    OrderSources,
    Sources,
    get_core_columns,
    ordered_on_or_after,
    id_column,
    open_sources,
)
from orderloom.sinks.staging import Staging, scratch_staging


class Stage(StrEnum):
    """Names of the staging tables written by a refresh."""

    ORDERS = "Orders"
    ORDER_LIST = "OrderList"
    LINES = "OrderDetails"
    EMPLOYEES = "Employees"
    SHIPPERS = "Shippers"
    CUSTOMERS = "Customers"
    PRODUCTS = "Products"
    DATASET = "Data"


def open_staging(
    spark: SparkSession,
    cutoff: TimestampLike | None,
    root: str | None = None,
    run_id: str | None = None,
) -> Staging:
    """Open a run's staging area. Resuming the run with a different cutoff is rejected."""
    return Staging(
        spark, root, run_id, {"cutoff": cutoff and str(parse_moment(cutoff))}
    )


def get_refresh_entities(
    tables: OrderSources, cutoff: TimestampLike | None
) -> list[Entity]:
    """Return the entities a refresh extracts, with the parent keys that filter each one."""

    def build_child_entity(name: str, table: str, parent: str) -> Entity:
        return Entity(
            name,
            tables[table],
            parent,
            [id_column(table)],
            columns=get_core_columns(table),
        )

    recent_orders = tables[ORDERS].where(ordered_on_or_after(cutoff))
    return [
        Entity(Stage.ORDERS, recent_orders, columns=get_core_columns(ORDERS)),
        Entity(Stage.ORDER_LIST, parent=Stage.ORDERS, columns=["orderid"]),
        replace(
            build_child_entity(Stage.LINES, LINES, Stage.ORDER_LIST), regrouped=True
        ),
        build_child_entity(Stage.EMPLOYEES, EMPLOYEES, Stage.ORDERS),
        build_child_entity(Stage.SHIPPERS, SHIPPERS, Stage.ORDERS),
        build_child_entity(Stage.CUSTOMERS, CUSTOMERS, Stage.ORDERS),
        Entity(Stage.PRODUCTS, product_lookup(tables), Stage.LINES, ["productid"]),
    ]


def extract_stage(
    spark: SparkSession,
    sources: Sources,
    name: str,
    cutoff: TimestampLike | None = DEFAULT_CUTOFF,
    staging: Staging | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stage the named extract after its upstream dependencies, and read it back."""
    staging = staging or open_staging(spark, cutoff)
    *ancestors, entity = lineage(
        get_refresh_entities(open_sources(spark, sources), cutoff), name
    )
    extract_related(ancestors, staging, reuse_finished=True)
    return extract_entity(replace(entity, columns=columns or entity.columns), staging)


def extract_orders(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage the orders dated on or after the cutoff. Orders with a null date are excluded."""
    return extract_stage(spark, sources, Stage.ORDERS, cutoff, staging)


def stage_order_list(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
    columns: Sequence[str] = ("orderid",),
) -> DataFrame:
    """Stage selected columns of the staged orders as the key list for the order line extract."""
    return extract_stage(spark, sources, Stage.ORDER_LIST, cutoff, staging, columns)


def collect_order_lines(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage the lines of the orders in the staged order list, preserving duplicates."""
    return extract_stage(spark, sources, Stage.LINES, cutoff, staging)


def collect_employees(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage the employees referenced by the staged orders."""
    return extract_stage(spark, sources, Stage.EMPLOYEES, cutoff, staging)


def collect_shippers(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage the shippers referenced by the staged orders."""
    return extract_stage(spark, sources, Stage.SHIPPERS, cutoff, staging)


def collect_customers(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage the customers referenced by the staged orders."""
    return extract_stage(spark, sources, Stage.CUSTOMERS, cutoff, staging)


def collect_products(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
) -> DataFrame:
    """Stage the products referenced by the staged lines, with category name and supplier contact."""
    return extract_stage(spark, sources, Stage.PRODUCTS, cutoff, staging)


def keyed_extract_composite(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    staging: Staging | None = None,
    key: Sequence[str] = ("custid", "shipcountry"),
) -> DataFrame:
    """Stage the orders before the cutoff that match a recent order on the composite key."""
    tables = open_sources(spark, sources)
    staging = staging or open_staging(spark, cutoff)
    earlier_orders = tables[ORDERS].where(~ordered_on_or_after(cutoff))
    with earlier_orders.matching(tables.orders_from(cutoff), key) as orders:
        return staging.write("EarlierOrders", orders.select(*get_core_columns(ORDERS)))


def collect_employees_with_managers(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the employees on recent orders and their management chains, with distance in hops."""
    tables = open_sources(spark, sources)
    employees = tables.read(EMPLOYEES)
    orders = tables.orders_from(cutoff)
    with scratch_staging(spark) as staging:
        hierarchy = follow_references(employees, orders, "empid", "mgrid", staging)
        return Folder(spark, new_scratch_path(spark, "employees")).write(hierarchy)


EXTRACT_ORDERS_SQL = f"SELECT * EXCLUDE (recordedat) FROM ({RECENT_ORDERS_SQL})"

STAGE_ORDER_LIST_SQL = f"SELECT orderid FROM ({RECENT_ORDERS_SQL})"

COLLECT_ORDER_LINES_SQL = f"SELECT * EXCLUDE (recordedat) FROM ({RECENT_LINES_SQL})"

COLLECT_EMPLOYEES_SQL = f"""
SELECT * EXCLUDE (mgrid) FROM src_employees SEMI JOIN ({RECENT_ORDERS_SQL}) USING (empid)
"""

COLLECT_SHIPPERS_SQL = f"""
SELECT * FROM src_shippers SEMI JOIN ({RECENT_ORDERS_SQL}) USING (shipperid)
"""

COLLECT_CUSTOMERS_SQL = f"""
SELECT * FROM src_customers SEMI JOIN ({RECENT_ORDERS_SQL}) USING (custid)
"""

COLLECT_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_DIMENSION_SQL}) SEMI JOIN ({RECENT_LINES_SQL}) USING (productid)
"""

KEYED_EXTRACT_COMPOSITE_SQL = f"""
SELECT * EXCLUDE (recordedat)
FROM src_orders SEMI JOIN ({RECENT_ORDERS_SQL}) USING (custid, shipcountry)
WHERE orderdate < TIMESTAMP '2016-05-01'
"""

COLLECT_EMPLOYEES_WITH_MANAGERS_SQL = f"""
WITH RECURSIVE reached(empid, distance) USING KEY (empid) AS (
    SELECT DISTINCT empid, 0 FROM ({COLLECT_EMPLOYEES_SQL})
    UNION ALL
    SELECT DISTINCT e.mgrid, r.distance + 1
    FROM reached r JOIN src_employees e USING (empid)
    WHERE e.mgrid IN (SELECT empid FROM src_employees)
      AND e.mgrid NOT IN (SELECT empid FROM recurring.reached)
)
SELECT * FROM reached
"""
