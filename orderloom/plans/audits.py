"""Audit reports for a refresh: source reconciliation, changes between runs and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    when,
    zeroifnull,
)

from orderloom.functions.dates import TimestampLike, truncate_to_day
from orderloom.functions.frequency import most_frequent
from orderloom.functions.money import (
    discounted_cost,
    zero_if_null,
    sum_or_zero,
    round_to_integer,
)
from orderloom.operators.reshape import union_by_name
from orderloom.operators.skew import group_by_key
from orderloom.plans.order_features import (
    CHOSEN_FEATURES_SQL,
    COST_SQL,
    ORDER_FEATURES_SQL,
    ORDER_TOTAL_COST_SQL,
    order_totals,
    read_orders_and_lines,
    filter_lines_with_order_id,
)
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    LINES,
    ORDERS,
    RECENT_ORDERS_SQL,
    Sources,
    ordered_on_or_after,
    open_sources,
    recorded_before,
)
from orderloom.sources.inline import inline_table

OUTCOMES = ("no_order", "undated", "before_cutoff", "no_lines", "kept")


def refresh_reconciliation(
    spark: SparkSession, sources: Sources, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Reconcile every source order, line and amount to one of the five ``OUTCOMES``.

    The counts sum to the source totals. For ``kept`` orders, ``rounded_cost`` is the sum of the
    destination's order totals, so its difference from ``exact_cost`` is the rounding error.
    """
    tables = open_sources(spark, sources)
    orders = tables.read(ORDERS).selectExpr("orderid", "orderdate", "true AS is_order")
    orders_with_totals = orders.join(
        order_totals(tables.read(LINES)), "orderid", "full"
    )
    outcome = (
        when(isnull("is_order"), "no_order")
        .when(isnull("orderdate"), "undated")
        .when(~ordered_on_or_after(cutoff), "before_cutoff")
        .when(isnull("line_count"), "no_lines")
        .otherwise("kept")
    )
    placeholders = inline_table(spark, [[name] for name in OUTCOMES], "outcome string")
    rounded_cost = when(
        col("outcome") == "kept", round_to_integer(zero_if_null("totalcost"))
    )
    return (
        union_by_name([orders_with_totals.withColumn("outcome", outcome), placeholders])
        .groupBy("outcome")
        .agg(
            count("is_order").alias("order_count"),
            zeroifnull(F.sum("line_count")).alias("line_count"),
            zeroifnull(F.sum("uncosted_lines")).alias("uncosted_lines"),
            sum_or_zero("totalcost").alias("exact_cost"),
            F.sum(rounded_cost).alias("rounded_cost"),
        )
    )


def refresh_diff(
    spark: SparkSession,
    sources: Sources,
    earlier_run: TimestampLike = "20171001",
    cutoff: TimestampLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the orders that were added, or whose features changed, since an earlier run.

    The earlier run covers the rows recorded before ``earlier_run``. Features for both runs are
    computed in a single pass over the lines.
    """
    orders, lines = read_orders_and_lines(open_sources(spark, sources), cutoff)
    in_earlier_run = recorded_before(earlier_run)
    costed = lines.withColumns({"cost": discounted_cost(), "old": in_earlier_run})
    features = group_by_key(
        costed,
        ["orderid"],
        _compute_old_and_new_features,
        for_join=True,
        partners=[orders],
    )
    existed_before = in_earlier_run & col("had_lines")
    is_unchanged = expr(
        "old_totalcost = new_totalcost AND old_topproductid <=> new_topproductid"
    )
    return (
        orders.join(features, "orderid")
        .where(~(existed_before & is_unchanged))
        .select(
            "orderid",
            when(existed_before, "changed").otherwise("added").alias("change_type"),
            when(existed_before, col("old_totalcost")).alias("old_totalcost"),
            "new_totalcost",
            when(existed_before, col("old_topproductid")).alias("old_topproductid"),
            "new_topproductid",
        )
    )


def late_arrival_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return a histogram of days from order date to last recorded row, with the cumulative share of orders.

    Use it to choose the lookback window for a partial refresh.
    """
    tables = open_sources(spark, sources)
    lines = filter_lines_with_order_id(tables.read(LINES))
    last_line_dates = lines.groupBy("orderid").agg(
        F.max(truncate_to_day("recordedat")).alias("last_line")
    )
    orders = (
        tables.read(ORDERS)
        .where("orderdate IS NOT NULL")
        .join(last_line_dates, "orderid")
    )
    lag_days = datediff(
        greatest(truncate_to_day("recordedat"), "last_line"),
        truncate_to_day("orderdate"),
    )
    histogram = orders.groupBy(lag_days.alias("lag_days")).agg(
        count("*").alias("order_count")
    )
    # Unpartitioned windows are safe here: there is one row per lag value, regardless of order volume.
    cumulative_count = F.sum("order_count").over(Window.orderBy("lag_days"))
    total_count = F.sum("order_count").over(Window.partitionBy())
    return histogram.withColumn("complete_share", cumulative_count / total_count)


def _compute_old_and_new_features(costed: DataFrame) -> DataFrame:
    """Compute each order's new features from all its lines, and old features from those flagged ``old``."""
    product_totals = costed.groupBy("orderid", "productid").agg(
        count("*").alias("new_lines"),
        count_if("old").alias("old_lines"),
        F.sum("cost").alias("new_cost"),
        F.sum(when(col("old"), col("cost"))).alias("old_cost"),
    )
    return product_totals.groupBy("orderid").agg(
        (F.sum("old_lines") > 0).alias("had_lines"),
        sum_or_zero("old_cost").alias("old_totalcost"),
        sum_or_zero("new_cost").alias("new_totalcost"),
        most_frequent("productid", "old_lines").alias("old_topproductid"),
        most_frequent("productid", "new_lines").alias("new_topproductid"),
    )


REFRESH_RECONCILIATION_SQL = f"""
WITH judged AS (
    SELECT orderid, totalcost,
           CASE WHEN orderdate IS NULL THEN 'undated'
                WHEN orderdate < TIMESTAMP '2016-05-01' THEN 'before_cutoff'
                WHEN line_count IS NULL THEN 'no_lines' ELSE 'kept' END AS fate
    FROM src_orders LEFT JOIN ({ORDER_TOTAL_COST_SQL}) USING (orderid)
), costs AS (
    SELECT coalesce(fate, 'no_order') AS fate, {COST_SQL} AS cost
    FROM src_lines LEFT JOIN judged USING (orderid)
)
SELECT outcome,
    (SELECT count(*) FROM judged WHERE fate = outcome) AS order_count,
    (SELECT count(*) FROM costs WHERE fate = outcome) AS line_count,
    (SELECT count(*) FROM costs WHERE fate = outcome AND cost IS NULL) AS uncosted_lines,
    coalesce((SELECT sum(cost) FROM costs WHERE fate = outcome), 0)::DECIMAL(38, 7) AS exact_cost,
    CASE WHEN outcome = 'kept' THEN
        (SELECT coalesce(sum(round(totalcost)), 0) FROM judged WHERE fate = 'kept')
    END::DECIMAL(38, 0) AS rounded_cost
FROM unnest({list(OUTCOMES)}) AS outcomes(outcome)
"""

REFRESH_DIFF_SQL = f"""
WITH chosen_lines AS (FROM src_lines WHERE recordedat < TIMESTAMP '2017-10-01'),
earlier AS (
    FROM ({CHOSEN_FEATURES_SQL}) JOIN ({RECENT_ORDERS_SQL}) USING (orderid)
    WHERE recordedat < TIMESTAMP '2017-10-01'
),
later AS (FROM ({ORDER_FEATURES_SQL}) JOIN ({RECENT_ORDERS_SQL}) USING (orderid))
SELECT n.orderid, if(o.orderid IS NULL, 'added', 'changed') AS change_type,
       o.totalcost AS old_totalcost, n.totalcost AS new_totalcost,
       o.topproductid AS old_topproductid, n.topproductid AS new_topproductid
FROM later n LEFT JOIN earlier o ON o.orderid = n.orderid
WHERE o.totalcost IS DISTINCT FROM n.totalcost OR o.topproductid IS DISTINCT FROM n.topproductid
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH lags AS (
    SELECT (max(greatest(o.recordedat, l.recordedat))::DATE - orderdate::DATE)::INTEGER AS lag_days
    FROM src_orders o JOIN src_lines l USING (orderid)
    WHERE orderdate IS NOT NULL GROUP BY orderid, orderdate
)
SELECT lag_days, count(*) AS order_count,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS complete_share
FROM lags GROUP BY lag_days
"""
