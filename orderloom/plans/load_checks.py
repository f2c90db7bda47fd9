"""Pre-load validation reports that show whether a destination would reject the dataset, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnull, lit, zeroifnull
from pyspark.sql.types import IntegerType

from orderloom.functions.dates import TimestampLike
from orderloom.functions.frequency import most_frequent
from orderloom.operators.constraints import (
    conversion_report,
    key_violations_from_counts,
    limit_report,
)
from orderloom.operators.profile import profile_columns
from orderloom.operators.reshape import union_with_labels
from orderloom.operators.skew import balanced_join, cluster, repartition_unless_skewed
from orderloom.plans.dataset import (
    DESTINATION_SPEC,
    ORDER_DATASET_SQL,
    ORDER_DIMENSIONS,
    WHOLE_HISTORY_DATASET_SQL,
    order_dataset,
)
from orderloom.plans.products import product_lookup
from orderloom.plans.refresh import STORED_COLUMNS_SQL
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    LINES,
    Sources,
    id_column,
    open_sources,
)


def check_column_limits(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = None
) -> DataFrame:
    """Report the violation count and first violating order for each size-limited column.

    ``orderid`` is checked against the 32-bit range to warn about destinations with a narrower type.
    """
    narrow_spec = DESTINATION_SPEC.with_types(orderid=IntegerType())
    dataset = order_dataset(spark, sources, cutoff)
    return limit_report(
        dataset, narrow_spec, [*narrow_spec.widths, "orderid"], label="orderid"
    )


def check_primary_key(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = None
) -> DataFrame:
    """Report null and duplicate keys in the dataset (by order) and lines (by order and product).

    The dataset is not built. An order's row count is the product of its join fan-out in each
    lookup, so only duplicate lookup keys are joined. Both checks share one aggregation of the lines.
    """
    tables = open_sources(spark, sources)
    lines = tables.read(LINES)
    orders = tables.orders_from(cutoff)
    line_keys = repartition_unless_skewed(
        lines.select("orderid", "productid"), ["orderid"], like=lines
    )
    line_counts = line_keys.groupBy("orderid", "productid").agg(
        count("*").alias("row_count")
    )
    top_products = line_counts.groupBy("orderid").agg(
        most_frequent("productid", "row_count").alias("productid")
    )
    # A plain equi-join would push a not-null filter down to this side and prevent shuffle reuse.
    null_safe_keys = {"_id": zeroifnull("orderid"), "_no_id": isnull("orderid")}
    top_products = cluster(
        top_products.withColumns(null_safe_keys).drop("orderid"),
        [*null_safe_keys],
        like=lines,
    )
    joined = (
        orders.withColumns(null_safe_keys)
        .join(top_products, [*null_safe_keys])
        .withColumn("row_count", lit(1))
    )
    lookups = [(product_lookup(tables).read(), "productid", lines)]
    lookups += [
        (tables.read(table), id_column(table), orders) for table in ORDER_DIMENSIONS
    ]
    for lookup, key, sampling_source in lookups:
        duplicate_keys = lookup.groupBy(key).count().where("count > 1")
        joined = balanced_join(joined, duplicate_keys, [key], "left", sampling_source)
        joined = joined.withColumn(
            "row_count", expr("row_count * coalesce(count, 1)")
        ).drop("count")
    violations = {
        "dataset": key_violations_from_counts(joined, DESTINATION_SPEC.key),
        LINES: key_violations_from_counts(line_counts, ["orderid", "productid"]),
    }
    report = union_with_labels("table_name", violations)
    return report.select("table_name", "orderid", "productid", "violation", "row_count")


def load_conversions(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the values in each column that a load silently changes.

    Date conversion, rounding, truncation or padding makes these values differ between the
    destination and the sources.
    """
    return conversion_report(order_dataset(spark, sources, cutoff), DESTINATION_SPEC)


def dataset_column_profile(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Profile each dataset column: null, blank and distinct counts, and maximum length."""
    return profile_columns(order_dataset(spark, sources, cutoff))


_TEXT_LIMITS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}', count(*) FILTER (kept > {width}),
           count(*) FILTER (length({name}) > {width} AND kept <= {width}),
           min(orderid) FILTER (kept > {width})
    FROM (SELECT *, length(rtrim({name}, ' ')) AS kept FROM built)
    """ for name, width in DESTINATION_SPEC.widths.items())

CHECK_COLUMN_LIMITS_SQL = f"""
WITH built AS ({WHOLE_HISTORY_DATASET_SQL})
SELECT 'orderid' AS column_name, count(*) AS violation_count, 0::BIGINT AS trimmed_count,
       min(orderid) AS first_orderid
FROM built WHERE orderid NOT BETWEEN -2147483648 AND 2147483647
UNION ALL {_TEXT_LIMITS_SQL}
"""

CHECK_PRIMARY_KEY_SQL = f"""
SELECT 'dataset' AS table_name, orderid, NULL::BIGINT AS productid,
       'repeated_key' AS violation, count(*) AS row_count
FROM ({WHOLE_HISTORY_DATASET_SQL}) GROUP BY orderid HAVING count(*) > 1
UNION ALL
SELECT 'src_lines', orderid, productid,
       if(orderid IS NULL OR productid IS NULL, 'null_key', 'repeated_key'), count(*)
FROM src_lines GROUP BY orderid, productid
HAVING count(*) > 1 OR orderid IS NULL OR productid IS NULL
"""

_CONVERSIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS stored_count,
           count(*) FILTER ({name} <> original.{name}) AS changed_count
    FROM stored WHERE original.{name} IS NOT NULL
    """ + (f"AND length(rtrim(original.{name}, ' ')) <= {width}" if width else "")
    for name, width in {
        **dict.fromkeys(DESTINATION_SPEC.columns),
        **DESTINATION_SPEC.widths,
    }.items()
)

LOAD_CONVERSIONS_SQL = f"""
WITH stored AS (SELECT built AS original, {STORED_COLUMNS_SQL} FROM ({ORDER_DATASET_SQL}) built)
{_CONVERSIONS_SQL}
"""

_COLUMN_PROFILES_SQL = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count
    """
    + (
        f""", count(*) FILTER (replace({name}, ' ', '') = '') AS blank_count,
           max(length({name}))::INTEGER AS max_length FROM built"""
        if name in DESTINATION_SPEC.widths
        else "FROM built"
    )
    for name in DESTINATION_SPEC.columns
)

DATASET_COLUMN_PROFILE_SQL = (
    f"WITH built AS ({ORDER_DATASET_SQL}) {_COLUMN_PROFILES_SQL}"
)
