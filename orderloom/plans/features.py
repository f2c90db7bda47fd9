"""Customer, product and order history features for modeling and analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lag,
    row_number,
    unix_date,
    zeroifnull,
)

from orderloom.functions.dates import TimestampLike, truncate_to_day
from orderloom.functions.frequency import most_frequent
from orderloom.functions.money import zero_if_null, sum_or_zero
from orderloom.operators.lookup import join_lookup, prefixed_aliases
from orderloom.operators.skew import (
    KEY_SALT_COLUMN,
    balanced_join,
    cluster,
    repartition_with_salt,
)
from orderloom.plans.order_features import (
    ORDER_TOTAL_COST_SQL,
    TOTAL_SQL,
    order_totals,
    read_orders_and_lines,
    aggregate_product_subtotals,
)
from orderloom.plans.tables import (
    CUSTOMERS,
    DEFAULT_CUTOFF,
    RECENT_ORDERS_SQL,
    Sources,
    ordered_on_or_after,
    open_sources,
)

RECENT_DAYS = 90


def customer_features(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Aggregate recent orders by customer: count, date range, total cost, most frequent product."""
    tables = open_sources(spark, sources)
    orders, lines = read_orders_and_lines(tables, cutoff)
    orders = orders.where("custid IS NOT NULL").select("orderid", "custid", "orderdate")
    # Count each order under its first product only, so one aggregation yields all metrics.
    is_first = (
        row_number().over(Window.partitionBy("orderid").orderBy("productid")) == 1
    )
    subtotals = aggregate_product_subtotals(lines).withColumn("is_first", is_first)
    purchases = balanced_join(
        subtotals,
        orders.withColumn("day", truncate_to_day("orderdate")),
        ["orderid"],
        like=lines,
    )
    salted = repartition_with_salt(purchases, ["custid"], "productid", like=orders)
    per_product = salted.groupBy("custid", KEY_SALT_COLUMN, "productid").agg(
        count_if("is_first").alias("orders"),
        F.sum("line_count").alias("lines"),
        F.sum("cost").alias("cost"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    metrics = per_product.groupBy("custid").agg(
        F.sum("orders").alias("order_count"),
        F.min("first_day").alias("first_orderdate"),
        F.max("last_day").alias("last_orderdate"),
        sum_or_zero("cost").alias("totalcost"),
        most_frequent("productid", "lines").alias("topproductid"),
    )
    attributes = prefixed_aliases("", "companyname", "city")
    customer_ids = orders.select("custid").distinct()
    enriched = join_lookup(
        metrics, tables.read(CUSTOMERS), "custid", attributes, like=customer_ids
    )
    return enriched.select("custid", *attributes, *metrics.columns[1:])


def product_features(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Aggregate recent orders by product: line, order and customer counts, cost and top country."""
    orders, lines = read_orders_and_lines(open_sources(spark, sources), cutoff)
    subtotals = aggregate_product_subtotals(lines.where("productid IS NOT NULL"))
    order_attributes = orders.select("orderid", "custid", "shipcountry")
    sales = balanced_join(subtotals, order_attributes, ["orderid"], like=lines)
    salted = repartition_with_salt(sales, ["productid"], "custid", like=lines)
    per_customer = salted.groupBy(
        "productid", KEY_SALT_COLUMN, "custid", "shipcountry"
    ).agg(
        F.sum("line_count").alias("lines"),
        count("*").alias("orders"),
        F.sum("cost").alias("cost"),
    )
    # Count each customer under their first country only, so all metrics are additive downstream.
    customer_window = Window.partitionBy(
        "productid", KEY_SALT_COLUMN, "custid"
    ).orderBy("shipcountry")
    is_first_country = isnotnull("custid") & (row_number().over(customer_window) == 1)
    flagged = per_customer.withColumn("customers", is_first_country.cast("int"))
    sums = [
        F.sum(name).alias(name) for name in ("lines", "orders", "customers", "cost")
    ]
    partial_sums = flagged.groupBy("productid", KEY_SALT_COLUMN, "shipcountry").agg(
        *sums
    )
    per_country = (
        cluster(partial_sums, ["productid"], lines)
        .groupBy("productid", "shipcountry")
        .agg(*sums)
    )
    return per_country.groupBy("productid").agg(
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        F.sum("customers").alias("customer_count"),
        sum_or_zero("cost").alias("totalcost"),
        most_frequent("shipcountry", "lines").alias("topshipcountry"),
    )


def order_history_features(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute point-in-time features for each recent order from its customer's order history.

    Only orders from earlier days are included. The windows run over one row per customer and day,
    so their size is bounded by the number of days, regardless of a customer's order volume.
    """
    orders, lines = read_orders_and_lines(open_sources(spark, sources), None)
    orders = orders.where("custid IS NOT NULL AND orderdate IS NOT NULL").select(
        "orderid",
        "custid",
        "orderdate",
        unix_date(truncate_to_day("orderdate")).alias("day"),
    )
    orders_with_totals = orders.join(
        order_totals(lines).select("orderid", "totalcost"), "orderid"
    )
    daily_totals = orders_with_totals.groupBy("custid", "day").agg(
        count("*").alias("orders"), F.sum("totalcost").alias("cost")
    )
    customer_window = Window.partitionBy("custid").orderBy("day")
    prior_days_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    history = daily_totals.select(
        "custid",
        "day",
        zeroifnull(F.sum("orders").over(prior_days_window)).alias("prior_orders"),
        zero_if_null(F.sum("cost").over(prior_days_window)).alias("prior_cost"),
        zero_if_null(
            F.sum("cost").over(customer_window.rangeBetween(-RECENT_DAYS, -1))
        ).alias("cost_90d"),
        (col("day") - lag("day").over(customer_window)).alias("days_since_last"),
    )
    recent_orders = orders_with_totals.where(ordered_on_or_after(cutoff)).drop(
        "orderdate"
    )
    enriched = balanced_join(recent_orders, history, ["custid", "day"], like=orders)
    return enriched.select("orderid", "custid", "totalcost", *history.columns[2:])


_RECENT_SALES_SQL = f"FROM src_lines JOIN ({RECENT_ORDERS_SQL}) USING (orderid)"

CUSTOMER_FEATURES_SQL = f"""
SELECT custid, companyname, city, order_count, first_orderdate, last_orderdate, totalcost,
       topproductid
FROM (
    SELECT custid, count(DISTINCT orderid) AS order_count, min(orderdate)::DATE AS first_orderdate,
           max(orderdate)::DATE AS last_orderdate, {TOTAL_SQL} AS totalcost
    {_RECENT_SALES_SQL} WHERE custid IS NOT NULL GROUP BY custid
)
LEFT JOIN (
    SELECT custid, productid AS topproductid
    {_RECENT_SALES_SQL} WHERE productid IS NOT NULL GROUP BY custid, productid
    QUALIFY row_number() OVER (PARTITION BY custid ORDER BY count(*) DESC, productid) = 1
) USING (custid)
LEFT JOIN src_customers USING (custid)
"""

PRODUCT_FEATURES_SQL = f"""
FROM (
    SELECT productid, count(*) AS line_count, count(DISTINCT orderid) AS order_count,
           count(DISTINCT custid) AS customer_count, {TOTAL_SQL} AS totalcost
    {_RECENT_SALES_SQL} WHERE productid IS NOT NULL GROUP BY productid
)
LEFT JOIN (
    SELECT productid, shipcountry AS topshipcountry
    {_RECENT_SALES_SQL} WHERE shipcountry IS NOT NULL GROUP BY productid, shipcountry
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY count(*) DESC, shipcountry) = 1
) USING (productid)
"""

ORDER_HISTORY_FEATURES_SQL = f"""
WITH costed AS (
    SELECT orderid, custid, orderdate, orderdate::DATE AS day, totalcost
    FROM src_orders JOIN ({ORDER_TOTAL_COST_SQL}) USING (orderid)
    WHERE custid IS NOT NULL AND orderdate IS NOT NULL
)
SELECT orderid, custid, totalcost, count(*) OVER earlier AS prior_orders,
       coalesce(sum(totalcost) OVER earlier, 0)::DECIMAL(38, 7) AS prior_cost,
       coalesce(sum(totalcost) OVER lately, 0)::DECIMAL(38, 7) AS cost_90d,
       (day - max(day) OVER earlier)::INTEGER AS days_since_last
FROM costed
WINDOW earlier AS (PARTITION BY custid ORDER BY day
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       lately AS (PARTITION BY custid ORDER BY day
                  RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY orderdate >= TIMESTAMP '2016-05-01'
"""
