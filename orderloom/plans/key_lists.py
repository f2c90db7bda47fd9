"""Reports on the keys a refresh pushes down to its sources: values, cardinality, selectivity, skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
)

from orderloom.functions.dates import TimestampLike
from orderloom.functions.sketches import approx_distinct
from orderloom.operators.bloom import BROADCAST_LIMIT_BYTES, BloomFilter
from orderloom.operators.frequent import top_frequent_values
from orderloom.operators.reshape import (
    aggregate_to_rows,
    union_by_name,
    union_with_labels,
)
from orderloom.operators.skew import balanced_join
from orderloom.plans.order_features import read_orders_and_lines
from orderloom.plans.tables import (
    CUSTOMERS,
    DEFAULT_CUTOFF,
    EMPLOYEES,
    LINES,
    ORDERS,
    PRODUCTS,
    RECENT_LINES_SQL,
    RECENT_ORDERS_SQL,
    SHIPPERS,
    OrderSources,
    Sources,
    open_sources,
)
from orderloom.sources.inline import inline_table

# The table each key list is pushed down to. All keys except the last come from the orders.
_TARGET_TABLE_BY_KEY = {
    "orderid": LINES,
    "custid": CUSTOMERS,
    "empid": EMPLOYEES,
    "shipperid": SHIPPERS,
    "productid": PRODUCTS,
}
_ORDER_KEYS = list(_TARGET_TABLE_BY_KEY)[:-1]

# The table on the "many" side of the join for each join key.
_FACT_TABLE_BY_KEY = {
    "orderid": LINES,
    "productid": LINES,
    "custid": ORDERS,
    "empid": ORDERS,
    "shipperid": ORDERS,
}


def distinct_key_lists(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the five lists of distinct non-null keys as ``key_name`` and ``key_value`` rows."""
    keys = _get_key_references(open_sources(spark, sources), cutoff).distinct()
    return keys.select(
        lit(list(_TARGET_TABLE_BY_KEY))[col("list")].alias("key_name"), "key_value"
    )


def approx_key_counts(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate each key list's cardinality with sketches, to help choose a pushdown strategy."""

    def estimate_cardinality(df: DataFrame, key_names: list[str]) -> DataFrame:
        agg_exprs = (
            struct(
                lit(name).alias("key_name"),
                count(name).alias("filled_rows"),
                approx_distinct(name).alias("approx_keys"),
            )
            for name in key_names
        )
        return aggregate_to_rows(df, agg_exprs)

    orders, lines = _get_recent_orders_and_line_ids(
        open_sources(spark, sources), cutoff
    )
    return estimate_cardinality(orders, _ORDER_KEYS).union(
        estimate_cardinality(lines, ["productid"])
    )


def approx_keyed_extract(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Filter the lines with a Bloom filter of recent order ids and count them per order.

    All lines of recent orders are kept. A fraction of a percent of other orders pass as false
    positives. A filter that is too large to broadcast is applied after aggregation, so individual
    lines are never shuffled.
    """

    def count_lines_per_order(lines: DataFrame) -> DataFrame:
        return lines.groupBy("orderid").agg(count("*").alias("line_count"))

    tables = open_sources(spark, sources)
    bloom_filter = BloomFilter.of(tables.orders_from(cutoff), ["orderid"])
    lines = tables.read(LINES)
    if bloom_filter.size_bytes <= broadcast_limit:
        return count_lines_per_order(bloom_filter.admit(lines, broadcast_limit))
    return bloom_filter.admit(
        count_lines_per_order(lines), broadcast_limit, unique=True
    )


def extract_selectivity(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Report the keys sent, keys matched and fraction of rows fetched for each secondary source.

    A fraction near 1 means that a full table scan is cheaper than key pushdown.
    """
    tables = open_sources(spark, sources)
    sent_keys = _get_key_references(tables, cutoff).selectExpr(
        "*", "1 AS sent", "0 AS held"
    )
    source_keys = (
        tables.read(table).selectExpr(
            f"{index} AS list", f"{name} AS key_value", "0 AS sent", "1 AS held"
        )
        for index, (name, table) in enumerate(_TARGET_TABLE_BY_KEY.items())
    )
    zero_rows = [(index, 0, 0) for index in range(len(_TARGET_TABLE_BY_KEY))]
    all_keys = union_by_name(
        [
            sent_keys,
            *source_keys,
            inline_table(spark, zero_rows, "list int, sent int, held int"),
        ]
    )
    per_key = all_keys.groupBy("list", "key_value").agg(
        F.max("sent").alias("sent"), F.sum("held").alias("held")
    )
    table_name = lit(list(_TARGET_TABLE_BY_KEY.values()))[col("list")].alias(
        "table_name"
    )
    per_table = per_key.groupBy(table_name).agg(
        expr("sum(sent) AS keys_sent"),
        expr("count_if(sent * held > 0) AS keys_matched"),
        expr("sum(held) AS source_rows"),
        expr("sum(sent * held) AS fetched_rows"),
    )
    return per_table.withColumn(
        "fetched_share", try_divide("fetched_rows", "source_rows")
    )


def join_key_skew(spark: SparkSession, sources: Sources, top: int = 20) -> DataFrame:
    """Return the ``top`` most frequent values of each refresh join key, across the full tables."""
    tables = open_sources(spark, sources)
    scans = {table: tables.read(table) for table in (ORDERS, LINES)}
    top_values = {
        key: top_frequent_values(scans[table], key, top)
        for key, table in _FACT_TABLE_BY_KEY.items()
    }
    rank_window = Window.partitionBy("key_name").orderBy(desc("row_count"), "key_value")
    return union_with_labels("key_name", top_values).select(
        "key_name",
        row_number().over(rank_window).alias("key_rank"),
        *("key_value", "row_count", "row_share"),
    )


def _get_recent_orders_and_line_ids(
    tables: OrderSources, cutoff: TimestampLike
) -> tuple[DataFrame, DataFrame]:
    """Return the recent orders, and the order and product ids of only their lines."""
    orders, lines = read_orders_and_lines(tables, cutoff)
    line_keys = lines.select("orderid", "productid")
    return orders, balanced_join(
        line_keys, orders.select("orderid"), ["orderid"], "left_semi"
    )


def _get_key_references(tables: OrderSources, cutoff: TimestampLike) -> DataFrame:
    """Return one row per non-null key reference.

    ``key_value`` holds the value, and ``list`` the key's index in ``_TARGET_TABLE_BY_KEY``.
    """
    orders, lines = _get_recent_orders_and_line_ids(tables, cutoff)
    order_keys = orders.select(
        posexplode(array(*_ORDER_KEYS)).alias("list", "key_value")
    )
    product_keys = lines.select(lit(len(_ORDER_KEYS)), "productid")
    return order_keys.union(product_keys).where("key_value IS NOT NULL")


DISTINCT_KEY_LISTS_SQL = " UNION ALL ".join(f"""
    SELECT DISTINCT '{name}' AS key_name, {name} AS key_value
    FROM ({RECENT_ORDERS_SQL if name in _ORDER_KEYS else RECENT_LINES_SQL})
    WHERE {name} IS NOT NULL
    """ for name in _TARGET_TABLE_BY_KEY)

_SELECTIVITY_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS keys_sent,
           count(*) FILTER (key_value IN (SELECT {name} FROM {table})) AS keys_matched,
           (SELECT count(*) FROM {table}) AS source_rows,
           (SELECT count(*) FROM {table}
            WHERE {name} IN (SELECT key_value FROM sent WHERE key_name = '{name}')) AS fetched_rows
    FROM sent WHERE key_name = '{name}'
    """ for name, table in _TARGET_TABLE_BY_KEY.items())

EXTRACT_SELECTIVITY_SQL = f"""
WITH sent AS ({DISTINCT_KEY_LISTS_SQL})
SELECT *, fetched_rows / nullif(source_rows, 0) AS fetched_share FROM ({_SELECTIVITY_COUNTS_SQL})
"""

JOIN_KEY_SKEW_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS key_name,
           (row_number() OVER (ORDER BY count(*) DESC, {name}))::INTEGER AS key_rank,
           {name} AS key_value, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM {table}) AS row_share
    FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY key_rank <= 20
    """ for name, table in _FACT_TABLE_BY_KEY.items())
