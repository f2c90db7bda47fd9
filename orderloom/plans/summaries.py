"""Sales summaries by month, country, category, supplier and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from orderloom.functions.dates import TimestampLike, truncate_to_month
from orderloom.functions.frequency import mode_count, most_frequent
from orderloom.functions.money import sum_or_zero
from orderloom.operators.frequent import approx_frequent_values
from orderloom.operators.lookup import join_lookup
from orderloom.operators.skew import (
    balanced_join,
    repartition_unless_skewed,
    group_by_key,
)
from orderloom.plans.dataset import ORDER_DATASET_SQL
from orderloom.plans.order_features import (
    TOTAL_SQL,
    order_features,
    order_totals,
    read_orders_and_lines,
    aggregate_product_subtotals,
)
from orderloom.plans.tables import (
    CATEGORIES,
    DEFAULT_CUTOFF,
    LINES,
    PRODUCTS,
    RECENT_LINES_SQL,
    RECENT_ORDERS_SQL,
    Sources,
    open_sources,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def country_month_top_product(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the product with the most order lines per month and destination country."""
    orders, lines = read_orders_and_lines(open_sources(spark, sources), cutoff)
    order_groups = orders.select(
        "orderid", truncate_to_month("orderdate").alias("order_month"), "shipcountry"
    )
    order_lines = balanced_join(
        lines.select("orderid", "productid"), order_groups, ["orderid"]
    )
    product_counts = order_lines.groupBy(
        "order_month", "shipcountry", "productid"
    ).count()
    return product_counts.groupBy("order_month", "shipcountry").agg(
        F.sum("count").alias("line_count"),
        most_frequent("productid", "count").alias("topproductid"),
        mode_count("productid", "count").alias("top_lines"),
    )


def dataset_monthly_summary(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Aggregate the order dataset by month, destination country and top product category.

    An order is counted once in each of its groups. Shippers, customers, employees and suppliers
    are not joined, because they could only duplicate an order within a group.
    """
    tables = open_sources(spark, sources)
    orders, lines = read_orders_and_lines(tables, cutoff)
    products = tables.read(PRODUCTS)
    aliases = {"categoryname": "topproductcategoryname"}
    product_categories = join_lookup(
        products, tables.read(CATEGORIES), "categoryid", aliases
    )
    product_categories = product_categories.select(
        "productid", "topproductcategoryname"
    )
    category_lookup = group_by_key(
        product_categories, ["productid"], lambda df: df.distinct(), like=products
    )
    enriched_orders = orders.join(
        order_features(lines, orders=orders), "orderid"
    ).select(
        truncate_to_month("orderdate").alias("order_month"),
        *("shipcountry", "totalcost"),
        col("topproductid").alias("productid"),
    )
    return (
        balanced_join(
            enriched_orders, category_lookup, ["productid"], "left", like=lines
        )
        .groupBy("order_month", "shipcountry", "topproductcategoryname")
        .agg(
            count("*").alias("order_count"),
            F.sum("totalcost").alias("totalcost"),
            F.max("totalcost").alias("max_totalcost"),
        )
    )


def supplier_category_cost(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return line count, order count and cost per supplier and category for all recent order lines.

    Lines with no matching product are grouped under a null supplier and category.
    """
    tables = open_sources(spark, sources)
    orders, lines = read_orders_and_lines(tables, cutoff)
    recent_subtotals = balanced_join(
        aggregate_product_subtotals(lines),
        orders.select("orderid"),
        ["orderid"],
        "left_semi",
        like=lines,
    )
    enriched = balanced_join(
        recent_subtotals, tables.read(PRODUCTS).distinct(), ["productid"], "left", lines
    )
    # If the products were broadcast, the subtotals keep their partitioning and this adds no shuffle.
    enriched = repartition_unless_skewed(enriched, ["orderid"], like=lines)
    per_order = enriched.groupBy("supplierid", "categoryid", "orderid").agg(
        F.sum("line_count").alias("line_count"), F.sum("cost").alias("cost")
    )
    return per_order.groupBy("supplierid", "categoryid").agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("order_count"),
        sum_or_zero("cost").alias("totalcost"),
    )


def approx_frequent_products(
    spark: SparkSession,
    sources: Sources,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find the products on at least ``min_share`` of all lines, using a fixed-size sketch."""
    lines = open_sources(spark, sources).read(LINES)
    frequent = approx_frequent_values(lines, "productid", min_share, max_error)
    return frequent.toDF("productid", "approx_lines", "total_lines")


def approx_totalcost_quantiles(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the median and upper ``QUANTILES`` of the order totals for each month."""
    orders, lines = read_orders_and_lines(open_sources(spark, sources), cutoff)
    totals = orders.join(order_totals(lines), "orderid")
    estimates = percentile_approx(
        col("totalcost").cast("double"), list(QUANTILES.values()), round(1 / rank_error)
    )
    return totals.groupBy(truncate_to_month("orderdate").alias("order_month")).agg(
        count("*").alias("order_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


COUNTRY_MONTH_TOP_PRODUCT_SQL = f"""
WITH counted AS (
    SELECT date_trunc('month', orderdate)::DATE AS order_month, shipcountry, productid,
           count(*) AS lines, count(productid) AS votes
    FROM src_lines JOIN ({RECENT_ORDERS_SQL}) USING (orderid) GROUP BY ALL
)
SELECT order_month, shipcountry, sum(lines)::BIGINT AS line_count,
       first(productid ORDER BY votes DESC, productid) AS topproductid, max(votes) AS top_lines
FROM counted GROUP BY order_month, shipcountry
"""

DATASET_MONTHLY_SUMMARY_SQL = f"""
SELECT date_trunc('month', orderdate)::DATE AS order_month, shipcountry, topproductcategoryname,
       count(*) AS order_count, sum(totalcost) AS totalcost, max(totalcost) AS max_totalcost
FROM (
    SELECT DISTINCT orderid, orderdate, shipcountry, topproductcategoryname, totalcost
    FROM ({ORDER_DATASET_SQL})
)
GROUP BY ALL
"""

SUPPLIER_CATEGORY_COST_SQL = f"""
SELECT supplierid, categoryid, count(*) AS line_count, count(DISTINCT orderid) AS order_count,
       {TOTAL_SQL} AS totalcost
FROM ({RECENT_LINES_SQL}) LEFT JOIN (SELECT DISTINCT * FROM src_products) USING (productid)
GROUP BY supplierid, categoryid
"""
