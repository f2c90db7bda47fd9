"""Trace a rejected load, or nulls in the dataset, back to the source rows that caused them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from orderloom.functions.dates import TimestampLike
from orderloom.functions.text import exceeds_width
from orderloom.operators.constraints import DUPLICATE_KEY, TOO_WIDE
from orderloom.operators.reshape import union_by_name
from orderloom.operators.skew import balanced_join, repartition_unless_skewed
from orderloom.plans.dataset import DESTINATION_SPEC
from orderloom.plans.order_features import (
    ORDER_FEATURES_SQL,
    order_features,
    read_orders_and_lines,
)
from orderloom.plans.tables import (
    CATEGORIES,
    CUSTOMERS,
    DEFAULT_CUTOFF,
    EMPLOYEES,
    ORDERS,
    PRODUCTS,
    RECENT_ORDERS_SQL,
    SHIPPERS,
    SUPPLIERS,
    OrderSources,
    Sources,
    id_column,
    open_sources,
)
from orderloom.sources.inline import inline_table

# Source-to-destination mapping of each table's text columns.
_TEXT_COLUMN_MAPPING = {
    ORDERS: {"shipcountry": "shipcountry"},
    SHIPPERS: {"phone": "shipperphone"},
    CUSTOMERS: {
        "companyname": "custcompanyname",
        "contactname": "custcontactname",
        "city": "custcity",
    },
    EMPLOYEES: {"firstname": "empfirstname"},
    PRODUCTS: {},
    CATEGORIES: {"categoryname": "topproductcategoryname"},
    SUPPLIERS: {"contactname": "topproductsuppliercontactname"},
}

# Lookup tables that an order references directly; its product key is that of its top product.
_REFERENCED_TABLES = (SHIPPERS, CUSTOMERS, EMPLOYEES, PRODUCTS)


def rejection_causes(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = None
) -> DataFrame:
    """Report the source rows that block a load, sorted by blocked order count, descending.

    Returns one row per table, id and invalid column; ``problem`` is ``repeated_key`` or
    ``too_wide``. Violations that affect no order in the dataset are excluded, so the report is
    empty if and only if the load would pass.
    """
    tables = open_sources(spark, sources)
    violations = {
        table: _find_violations(tables, table) for table in _TEXT_COLUMN_MAPPING
    }
    # Null out valid order ids so the reference counts don't need a group for every order.
    invalid_order_ids = violations[ORDERS].selectExpr("used_id AS faulty_id").distinct()
    orders = _get_dataset_orders(tables, cutoff).join(
        invalid_order_ids, col("orderid") == col("faulty_id"), "left"
    )
    reference_counts = _count_references(
        orders.withColumn("orderid", col("faulty_id")), (ORDERS, *_REFERENCED_TABLES)
    )
    blocking_violations = union_by_name(violations.values()).join(
        reference_counts, ["used_table", "used_id"]
    )
    causes = blocking_violations.groupBy(
        "table_name", "key_value", "column_name", "problem"
    )
    return causes.agg(F.sum("orders").alias("blocked_orders")).orderBy(
        desc("blocked_orders")
    )


def lookup_match_rates(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = DEFAULT_CUTOFF
) -> DataFrame:
    """For each lookup, count dataset orders whose key is null or has zero, one or many matches.

    Null and unmatched keys both produce null attributes in the dataset; this distinguishes them.
    """
    tables = open_sources(spark, sources)
    lookup_keys = (
        tables.read(table).selectExpr(
            f"'{table}' AS used_table", f"{id_column(table)} AS used_id", "1 AS copies"
        )
        for table in _REFERENCED_TABLES
    )
    placeholders = inline_table(
        spark, [[table] for table in _REFERENCED_TABLES], "used_table string"
    )
    key_counts = (
        union_by_name(
            [
                _count_references(
                    _get_dataset_orders(tables, cutoff), _REFERENCED_TABLES
                ),
                *lookup_keys,
                placeholders,
            ]
        )
        .groupBy("used_table", "used_id")
        .agg(F.sum("orders").alias("orders"), count("copies").alias("copies"))
    )
    conditions = {
        "null_orders": "used_id IS NULL",
        "unknown_orders": "used_id IS NOT NULL AND copies = 0",
        "matched_orders": "used_id IS NOT NULL AND copies = 1",
        "multiplied_orders": "used_id IS NOT NULL AND copies > 1",
    }
    return key_counts.groupBy(col("used_table").alias("table_name")).agg(
        *(
            expr(f"zeroifnull(sum(orders) FILTER (WHERE {condition})) AS {name}")
            for name, condition in conditions.items()
        )
    )


def _get_dataset_orders(
    tables: OrderSources, cutoff: TimestampLike | None
) -> DataFrame:
    """Return the orders that have lines, each with its top product as ``productid``."""
    orders, lines = read_orders_and_lines(tables, cutoff)
    features = order_features(lines, orders=orders)
    return orders.join(
        features.withColumnRenamed("topproductid", "productid"), "orderid"
    )


def _count_references(orders: DataFrame, table_names: tuple[str, ...]) -> DataFrame:
    """Count the ``orders`` that reference each (``used_table``, ``used_id``) pair."""
    ids = orders.select(*map(id_column, table_names)).toDF(*table_names)
    unpivoted = ids.unpivot([], list(table_names), "used_table", "used_id")
    return unpivoted.groupBy("used_table", "used_id").agg(count("*").alias("orders"))


def _find_violations(tables: OrderSources, table: str) -> DataFrame:
    """Find a table's constraint violations, linked to orders by ``used_table`` and ``used_id``."""
    key = id_column(table)
    df = tables.read(table)
    column_mapping = _TEXT_COLUMN_MAPPING[table]
    too_wide = (
        exceeds_width(col(name), DESTINATION_SPEC.widths[column_mapping[name]]).alias(
            name
        )
        for name in column_mapping
    )
    flagged = repartition_unless_skewed(df.select(key, *too_wide), [key], like=df)
    checks = [
        (key, DUPLICATE_KEY, count("*") > 1),
        *((name, TOO_WIDE, bool_or(name)) for name in column_mapping),
    ]
    check_structs = (
        struct(lit(name), lit(problem), failed) for name, problem, failed in checks
    )
    check_results = flagged.groupBy(key).agg(array(*check_structs).alias("findings"))
    exploded = check_results.select(
        key, inline("findings").alias("column_name", "problem", "failed")
    )
    violations = exploded.where("failed")
    referenced_table = table
    if table in (CATEGORIES, SUPPLIERS):
        products = tables.read(PRODUCTS).select("productid", key)
        violations = balanced_join(
            products.distinct(), violations, [key], like=products
        )
        referenced_table = PRODUCTS
    return violations.selectExpr(
        f"'{table}' AS table_name",
        f"{key} AS key_value",
        "column_name",
        "problem",
        f"'{referenced_table}' AS used_table",
        f"{id_column(referenced_table)} AS used_id",
    )


_INVALID_IDS_SQL = [
    (table, column, problem, f"SELECT {id_column(table)} FROM {table} {condition}")
    for table, column_mapping in _TEXT_COLUMN_MAPPING.items()
    for column, problem, condition in (
        (id_column(table), DUPLICATE_KEY, "GROUP BY 1 HAVING count(*) > 1"),
        *(
            (
                source_column,
                TOO_WIDE,
                f"WHERE length(rtrim({source_column}, ' ')) > {DESTINATION_SPEC.widths[target_column]}",
            )
            for source_column, target_column in column_mapping.items()
        ),
    )
]

REJECTION_CAUSES_SQL = f"""
WITH used AS (
    FROM src_orders JOIN ({ORDER_FEATURES_SQL}) USING (orderid)
    LEFT JOIN src_products ON productid = topproductid
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {id_column(table)} AS key_value, '{column}' AS column_name,
           '{problem}' AS problem, count(DISTINCT orderid) AS blocked_orders
    FROM used WHERE {id_column(table)} IN ({invalid_ids_sql}) GROUP BY {id_column(table)}
    """ for table, column, problem, invalid_ids_sql in _INVALID_IDS_SQL
)

LOOKUP_MATCH_RATES_SQL = f"""
WITH used AS (
    SELECT *, topproductid AS productid
    FROM ({RECENT_ORDERS_SQL}) JOIN ({ORDER_FEATURES_SQL}) USING (orderid)
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER (id IS NULL) AS null_orders,
           count(id) FILTER (copies IS NULL) AS unknown_orders,
           count(*) FILTER (copies = 1) AS matched_orders,
           count(*) FILTER (copies > 1) AS multiplied_orders
    FROM (SELECT {id_column(table)} AS id FROM used)
    LEFT JOIN (SELECT {id_column(table)} AS id, count(*) AS copies FROM {table} GROUP BY 1)
    USING (id)
    """ for table in _REFERENCED_TABLES
)
