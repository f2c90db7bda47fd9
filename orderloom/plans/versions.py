"""Dimension history: customer versions and the point-in-time order dataset."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.folders import new_scratch_path
from orderloom.functions.dates import TimestampLike
from orderloom.operators.changes import join_lookup_as_of, build_version_history
from orderloom.operators.lookup import prefixed_aliases
from orderloom.plans.dataset import DATASET_SPEC, ORDER_DIMENSION_ATTRIBUTES
from orderloom.plans.order_features import (
    ORDER_FEATURES_SQL,
    order_features,
    read_orders_and_lines,
)
from orderloom.plans.tables import (
    CATEGORIES,
    CHANGE_LOGS,
    CUSTOMERS,
    DEFAULT_CUTOFF,
    EMPLOYEES,
    PRODUCTS,
    RECENT_ORDERS_SQL,
    SHIPPERS,
    SUPPLIERS,
    Sources,
    id_column,
    open_sources,
)
from orderloom.sinks.parquet_table import LoadFolders
from orderloom.sinks.staging import scratch_staging

# Join products first: the category and supplier joins need the top product's keys as of the order date.
_JOIN_STAGES = {
    "Orders": {PRODUCTS: prefixed_aliases("", "categoryid", "supplierid")},
    "WithProducts": {
        CATEGORIES: prefixed_aliases("topproduct", "categoryname"),
        SUPPLIERS: prefixed_aliases("topproductsupplier", "contactname"),
        **ORDER_DIMENSION_ATTRIBUTES,
    },
}


def customer_history(
    spark: SparkSession, sources: Sources, path: str | None = None
) -> DataFrame:
    """Write every customer version with its validity period (SCD Type 2), and read it back."""
    tables = open_sources(spark, sources)
    history = build_version_history(
        tables.read(CUSTOMERS), tables.read(CHANGE_LOGS[CUSTOMERS]), "custid"
    )
    path = path or new_scratch_path(spark, "customer-history")
    return LoadFolders(spark, path, history.schema).replace(history)


def point_in_time_dataset(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Write the order dataset with dimension attributes as of each order date, and read it back.

    Changes recorded after an order do not affect its rows, so a model can be trained on them
    without data leakage.
    """
    tables = open_sources(spark, sources)
    orders, lines = read_orders_and_lines(tables, cutoff)
    features = order_features(lines, orders=orders).withColumnRenamed(
        "topproductid", "productid"
    )
    df = orders.drop("recordedat").join(features, "orderid")
    with scratch_staging(spark) as staging:
        for stage, lookups in _JOIN_STAGES.items():
            df = staged = staging.write(stage, df)
            for table, attributes in lookups.items():
                history = tables.read(table), tables.read(CHANGE_LOGS[table])
                df = join_lookup_as_of(
                    df, *history, id_column(table), attributes, "orderdate", staged
                )
        path = path or new_scratch_path(spark, "point-in-time")
        return LoadFolders(spark, path, DATASET_SPEC.schema).replace(df)


CUSTOMER_HISTORY_SQL = """
WITH changes AS (
    FROM src_customer_changes
    QUALIFY row_number() OVER (PARTITION BY custid, recordedat ORDER BY changeid DESC) = 1
), states AS (
    SELECT *, dense_rank() OVER (PARTITION BY custid ORDER BY recordedat NULLS FIRST) AS turn
    FROM (SELECT DISTINCT *, false AS deleted FROM src_customers UNION ALL BY NAME FROM changes)
), runs AS (
    SELECT *, turn - row_number() OVER (
        PARTITION BY custid, companyname, contactname, city ORDER BY turn) AS run
    FROM states WHERE NOT deleted
), periods AS (
    SELECT custid, companyname, contactname, city, first(recordedat ORDER BY turn) AS valid_from,
           max(turn) + 1 AS turn
    FROM runs GROUP BY custid, companyname, contactname, city, run
)
SELECT * EXCLUDE (turn) FROM periods
LEFT JOIN (SELECT DISTINCT custid, turn, recordedat AS valid_to FROM states) USING (custid, turn)
"""


def _as_of_join_sql(table: str, alias: str, left_alias: str) -> str:
    key = id_column(table)
    change_log = CHANGE_LOGS[table]
    return f"""
    LEFT JOIN (
        SELECT *, (SELECT min(recordedat) FROM {change_log} c WHERE c.{key} = t.{key}) AS ended FROM {table} t
        UNION ALL BY NAME
        SELECT *, lead(recordedat) OVER (PARTITION BY {key} ORDER BY recordedat, changeid) AS ended
        FROM {change_log} QUALIFY NOT deleted
    ) {alias} ON {alias}.{key} = {left_alias}.{key}
        AND orderdate >= coalesce({alias}.recordedat, '-infinity')
        AND orderdate < coalesce({alias}.ended, 'infinity')
    """


POINT_IN_TIME_DATASET_SQL = f"""
SELECT orderid, orderdate, shipcountry, totalcost, g.categoryname AS topproductcategoryname,
    u.contactname AS topproductsuppliercontactname, s.phone AS shipperphone,
    c.companyname AS custcompanyname, c.contactname AS custcontactname, c.city AS custcity,
    e.firstname AS empfirstname, e.birthdate AS empbirthdate, e.hiredate AS emphiredate
FROM (
    SELECT *, topproductid AS productid
    FROM ({RECENT_ORDERS_SQL}) JOIN ({ORDER_FEATURES_SQL}) USING (orderid)
) o
{_as_of_join_sql(PRODUCTS, "p", "o")} {_as_of_join_sql(CATEGORIES, "g", "p")}
{_as_of_join_sql(SUPPLIERS, "u", "p")} {_as_of_join_sql(SHIPPERS, "s", "o")}
{_as_of_join_sql(CUSTOMERS, "c", "o")} {_as_of_join_sql(EMPLOYEES, "e", "o")}
"""
