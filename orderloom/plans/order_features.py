"""Order-level features aggregated from order lines: total cost and most frequent product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from orderloom.functions.dates import TimestampLike
from orderloom.functions.frequency import most_frequent
from orderloom.functions.money import discounted_cost, sum_or_zero
from orderloom.operators.frequent import modes_with_ties
from orderloom.operators.keyed import filter_by_key_range
from orderloom.operators.reducers import (
    MergingReducer,
    Reducer,
    most_frequent_value,
    reduce_groups,
)
from orderloom.operators.skew import group_by_key
from orderloom.plans.tables import (
    LINES,
    OrderSources,
    Sources,
    get_core_columns,
    open_sources,
)


def filter_lines_with_order_id(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``orderid``, whether or not that order exists."""
    return lines.where("orderid IS NOT NULL")


def read_orders_and_lines(
    tables: OrderSources, cutoff: TimestampLike | None
) -> tuple[DataFrame, DataFrame]:
    """Read the orders placed on or after the cutoff, and a superset of their lines."""
    orders = tables.orders_from(cutoff)
    lines = filter_lines_with_order_id(tables.read(LINES))
    return orders, (
        lines if cutoff is None else filter_by_key_range(lines, orders, ["orderid"])
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Compute ``totalcost``, ``line_count`` and ``uncosted_lines`` per ``orderid``."""
    line_costs = lines.select("orderid", discounted_cost().alias("cost"))
    return line_costs.groupBy("orderid").agg(
        sum_or_zero("cost").alias("totalcost"),
        count("*").alias("line_count"),
        count_if(isnull("cost")).alias("uncosted_lines"),
    )


def aggregate_product_subtotals(lines: DataFrame, narrowed: bool = False) -> DataFrame:
    """Compute ``line_count`` and ``cost`` per ``orderid`` and ``productid``.

    Subtotals are additive, and all order features can be derived from them. Set ``narrowed`` if
    the lines were filtered by a join on ``orderid``. Such lines are either few or already well
    partitioned, so they are not repartitioned.
    """
    line_costs = _select_line_costs(lines)
    return (
        _aggregate_line_costs(line_costs)
        if narrowed
        else group_by_key(line_costs, ["orderid"], _aggregate_line_costs, like=lines)
    )


def merge_subtotals(subtotals: DataFrame) -> DataFrame:
    """Merge subtotals into one row per order and product."""
    return subtotals.groupBy("orderid", "productid").agg(
        F.sum("line_count").alias("line_count"), F.sum("cost").alias("cost")
    )


def compute_features_from_subtotals(subtotals: DataFrame) -> DataFrame:
    """Compute each order's features from one subtotal row per order and product."""
    return subtotals.groupBy("orderid").agg(
        F.sum("line_count").alias("line_count"),
        sum_or_zero("cost").alias("totalcost"),
        most_frequent("productid", "line_count").alias("topproductid"),
    )


def order_features(
    lines: DataFrame, narrowed: bool = False, orders: DataFrame | None = None
) -> DataFrame:
    """Compute ``line_count``, ``totalcost`` and ``topproductid`` per ``orderid``.

    The top product is the one on the most lines, regardless of quantity; ties go to the smallest
    id. This takes one shuffle, or two pre-aggregated shuffles if ``orderid`` is skewed.

    Pass the ``orders`` that the features will be joined to, so that there are enough partitions
    for both sides even when there are few lines. This never affects the result.
    """
    if narrowed:
        return compute_features_from_subtotals(
            aggregate_product_subtotals(lines, narrowed)
        )
    return group_by_key(
        _select_line_costs(lines),
        ["orderid"],
        lambda df: compute_features_from_subtotals(_aggregate_line_costs(df)),
        like=lines,
        for_join=True,
        partners=[] if orders is None else [orders],
    )


def line_cost(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return every order line with its exact discounted ``cost``."""
    lines = open_sources(spark, sources).read(LINES)
    return lines.select(*get_core_columns(LINES), discounted_cost().alias("cost"))


def order_total_cost(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the total cost and number of null-cost lines for each order id in the lines."""
    return order_totals(
        filter_lines_with_order_id(open_sources(spark, sources).read(LINES))
    )


def order_top_product(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each order's most frequent product, its line count and the number of tied products."""
    lines = filter_lines_with_order_id(open_sources(spark, sources).read(LINES)).select(
        "orderid", "productid"
    )
    modes = group_by_key(
        lines, ["orderid"], lambda df: modes_with_ties(df, ["orderid"], "productid")
    )
    return modes.toDF("orderid", "topproductid", "top_lines", "tied_products")


def custom_group_agg(
    spark: SparkSession,
    sources: Sources,
    group_column: str = "orderid",
    value_column: str = "productid",
    reducer: Reducer | MergingReducer = most_frequent_value("bigint"),
) -> DataFrame:
    """Aggregate one column of the lines per group with a custom Python reducer."""
    return reduce_groups(
        open_sources(spark, sources).read(LINES), group_column, value_column, reducer
    )


def _select_line_costs(lines: DataFrame) -> DataFrame:
    return filter_lines_with_order_id(lines).select(
        "orderid", "productid", discounted_cost().alias("cost")
    )


def _aggregate_line_costs(costed: DataFrame) -> DataFrame:
    grouped = costed.groupBy("orderid", "productid")
    return grouped.agg(count("*").alias("line_count"), F.sum("cost").alias("cost"))


COST_SQL = "CAST(unitprice * qty * (1 - discount) AS DECIMAL(31, 7))"

TOTAL_SQL = f"CAST(coalesce(sum({COST_SQL}), 0) AS DECIMAL(38, 7))"

# Expects the input lines in a relation named chosen_lines.
CHOSEN_FEATURES_SQL = f"""
SELECT orderid, line_count, totalcost, topproductid
FROM (
    SELECT orderid, count(*) AS line_count, {TOTAL_SQL} AS totalcost
    FROM chosen_lines WHERE orderid IS NOT NULL GROUP BY orderid
)
LEFT JOIN (
    SELECT orderid, productid AS topproductid
    FROM chosen_lines WHERE productid IS NOT NULL GROUP BY orderid, productid
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY count(*) DESC, productid) = 1
) USING (orderid)
"""

ORDER_FEATURES_SQL = (
    f"WITH chosen_lines AS (SELECT * FROM src_lines) {CHOSEN_FEATURES_SQL}"
)

LINE_COST_SQL = f"""
SELECT orderid, productid, unitprice, qty, discount, {COST_SQL} AS cost FROM src_lines
"""

ORDER_TOTAL_COST_SQL = f"""
SELECT orderid, {TOTAL_SQL} AS totalcost, count(*) AS line_count,
       count(*) - count({COST_SQL}) AS uncosted_lines
FROM src_lines WHERE orderid IS NOT NULL GROUP BY orderid
"""

ORDER_TOP_PRODUCT_SQL = """
WITH leaders AS (
    SELECT orderid, productid, count(productid) AS lines
    FROM src_lines WHERE orderid IS NOT NULL GROUP BY orderid, productid
    QUALIFY rank() OVER (PARTITION BY orderid ORDER BY count(productid) DESC) = 1
)
SELECT orderid, min(productid) AS topproductid, max(lines) AS top_lines,
       count(productid) AS tied_products
FROM leaders GROUP BY orderid
"""

CUSTOM_GROUP_AGG_SQL = (
    f"SELECT orderid, topproductid AS reduced_value FROM ({ORDER_FEATURES_SQL})"
)
