"""Data quality reports on source issues that cause join fan-out, null attributes or wrong totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from orderloom.functions.dates import TimestampLike
from orderloom.functions.money import discounted_cost
from orderloom.functions.predicates import any_of, is_true
from orderloom.operators.reshape import union_by_name
from orderloom.operators.skew import balanced_join
from orderloom.operators.spellings import build_spelling_map
from orderloom.plans.order_features import COST_SQL, read_orders_and_lines
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    LINES,
    FOREIGN_KEYS,
    ORDERS,
    RECENT_LINES_SQL,
    ForeignKey,
    OrderSources,
    Sources,
    get_core_columns,
    open_sources,
)

_LOOKUP_FOREIGN_KEYS = tuple(fk for fk in FOREIGN_KEYS if fk.target != ORDERS)


def repeated_lookup_keys(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report duplicate lookup keys, which would duplicate orders in a join.

    ``version_count`` distinguishes conflicting records from exact duplicates, and
    ``referring_rows`` counts the rows that reference the key.
    """
    tables = open_sources(spark, sources)
    # Pack each table's rows into a separate struct column so that one groupBy covers all tables.
    lookups = union_by_name(
        tables.read(fk.target).selectExpr(
            f"{index} AS link", f"{fk.column} AS key_value", f"struct(*) AS {fk.target}"
        )
        for index, fk in enumerate(_LOOKUP_FOREIGN_KEYS)
    )
    versions = lookups.groupBy(*lookups.columns).agg(count("*").alias("copies"))
    all_keys = union_by_name(
        [versions, _get_foreign_key_values(tables, _LOOKUP_FOREIGN_KEYS)]
    )
    key_counts = all_keys.groupBy("link", "key_value").agg(
        F.sum("copies").alias("row_count"),
        count("copies").alias("version_count"),
        count("refers").alias("referring_rows"),
    )
    table_name = lit([fk.target for fk in _LOOKUP_FOREIGN_KEYS])[col("link")]
    return (
        key_counts.where("row_count > 1")
        .select(table_name.alias("table_name"), "*")
        .drop("link")
    )


def dangling_references(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report foreign key values missing from their target table, with the orphaned row counts.

    These foreign keys span databases, so no single database can enforce them.
    """
    tables = open_sources(spark, sources)
    target_keys = (
        tables.read(fk.target).selectExpr(
            f"{index} AS link", f"{fk.column} AS key_value"
        )
        for index, fk in enumerate(FOREIGN_KEYS)
    )
    key_counts = (
        union_by_name([_get_foreign_key_values(tables, FOREIGN_KEYS), *target_keys])
        .groupBy("link", "key_value")
        .agg(count("refers").alias("row_count"), count("*").alias("mentions"))
    )
    return key_counts.where("row_count = mentions").select(
        lit([fk.table for fk in FOREIGN_KEYS])[col("link")].alias("table_name"),
        lit([fk.column for fk in FOREIGN_KEYS])[col("link")].alias("column_name"),
        "key_value",
        "row_count",
    )


def suspect_lines(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Report recent order lines that are duplicated or have missing or out-of-range values.

    The flags cover a null product, a null or negative cost, and a discount outside [0, 1].
    Duplicate lines are listed once, with their ``row_count``.
    """
    orders, lines = read_orders_and_lines(open_sources(spark, sources), cutoff)
    flags = {
        "no_product": isnull("productid"),
        "no_cost": isnull(discounted_cost()),
        "negative_cost": is_true(discounted_cost() < 0),
        "odd_discount": is_true(~col("discount").between(0, 1)),
    }
    line_counts = lines.groupBy(*get_core_columns(LINES)).agg(
        count("*").alias("row_count")
    )
    flagged = line_counts.where(any_of([col("row_count") > 1, *flags.values()]))
    recent_flagged = balanced_join(
        flagged, orders.select("orderid"), ["orderid"], "left_semi", like=lines
    )
    return recent_flagged.withColumns(flags)


def ship_country_spellings(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each ``shipcountry`` spelling with its order count and canonical spelling.

    Summaries group by exact string, so spelling variants split a country's metrics. Join this
    mapping to the orders to standardize them.
    """
    spellings = build_spelling_map(
        open_sources(spark, sources).read(ORDERS), "shipcountry"
    )
    return spellings.withColumnRenamed("row_count", "order_count")


def _get_foreign_key_values(
    tables: OrderSources, foreign_keys: tuple[ForeignKey, ...]
) -> DataFrame:
    """Return one row per non-null reference, with its foreign key's index. Scans each table once."""
    stack_args_by_table: dict[str, list[str]] = {}
    for index, fk in enumerate(foreign_keys):
        stack_args_by_table.setdefault(fk.table, []).append(f"{index}, {fk.column}")
    key_values = union_by_name(
        tables.read(table).selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (link, key_value)"
        )
        for table, args in stack_args_by_table.items()
    )
    return key_values.where("key_value IS NOT NULL").withColumn("refers", lit(True))


REPEATED_LOOKUP_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{target}' AS table_name, {column} AS key_value, sum(copies)::BIGINT AS row_count,
           count(*) AS version_count,
           (SELECT count(*) FROM {table} r WHERE r.{column} = v.{column}) AS referring_rows
    FROM (SELECT *, count(*) AS copies FROM {target} GROUP BY ALL) v
    GROUP BY {column} HAVING sum(copies) > 1
    """ for table, column, target in _LOOKUP_FOREIGN_KEYS)

DANGLING_REFERENCES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
           count(*) AS row_count
    FROM {table} ANTI JOIN {target} USING ({column})
    WHERE {column} IS NOT NULL GROUP BY {column}
    """ for table, column, target in FOREIGN_KEYS)

SUSPECT_LINES_SQL = f"""
SELECT * FROM (
    SELECT orderid, productid, unitprice, qty, discount, count(*) AS row_count,
           productid IS NULL AS no_product, {COST_SQL} IS NULL AS no_cost,
           coalesce({COST_SQL} < 0, false) AS negative_cost,
           coalesce(discount < 0 OR discount > 1, false) AS odd_discount
    FROM ({RECENT_LINES_SQL}) GROUP BY orderid, productid, unitprice, qty, discount
)
WHERE row_count > 1 OR no_product OR no_cost OR negative_cost OR odd_discount
"""

SHIP_COUNTRY_SPELLINGS_SQL = r"""
SELECT shipcountry,
       first(shipcountry) OVER (
           PARTITION BY nfc_normalize(lower(
               regexp_replace(shipcountry, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')))
           ORDER BY count(*) DESC, shipcountry
       ) AS standard_spelling,
       count(*) AS order_count
FROM src_orders WHERE shipcountry IS NOT NULL GROUP BY shipcountry
"""
