"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from orderloom.functions.dates import TimestampLike, truncate_to_day
from orderloom.plans.order_features import (
    ORDER_TOTAL_COST_SQL,
    order_totals,
    read_orders_and_lines,
)
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    RECENT_ORDERS_SQL,
    OrderSources,
    Sources,
    open_sources,
)
from orderloom.sinks.staging import Staging

log = logging.getLogger(__name__)

MEASURES = ("order_count", "totalcost", "idle_days")

# K-means converges once no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01


def customer_activity(
    tables: OrderSources, cutoff: TimestampLike, staging: Staging
) -> DataFrame:
    """Compute the ``MEASURES`` per customer.

    ``idle_days`` is relative to the latest order date across all customers.
    """
    orders, lines = read_orders_and_lines(tables, cutoff)
    orders_with_totals = orders.where("custid IS NOT NULL").join(
        order_totals(lines), "orderid"
    )
    activity = orders_with_totals.groupBy("custid").agg(
        count("*").alias("order_count"),
        F.sum("totalcost").alias("totalcost"),
        F.max(unix_date(truncate_to_day("orderdate"))).alias("last_day"),
    )
    activity = staging.write("Activity", activity)
    latest_day = lit(activity.agg(F.max("last_day")).first()[0]).cast("int")
    return activity.withColumn("idle_days", latest_day - col("last_day")).drop(
        "last_day"
    )


def customer_segments(
    spark: SparkSession,
    sources: Sources,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    segments: int = 5,
    seed: int = 0,
    max_passes: int = 50,
) -> DataFrame:
    """Cluster customers with recent orders using k-means and add a ``segment`` column."""
    activity = customer_activity(open_sources(spark, sources), cutoff, Staging(spark))
    feature_vector = _build_standardized_features(activity)
    if feature_vector is None:
        return activity.withColumn("segment", lit(0))
    features_df = activity.withColumn("features", feature_vector)
    kmeans = KMeans(
        k=segments,
        seed=seed,
        tol=TOLERANCE,
        maxIter=max_passes,
        predictionCol="segment",
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= max_passes:
        log.warning("the segments may not have settled within %d passes", max_passes)
    return model.transform(features_df).drop("features")


def _build_standardized_features(activity: DataFrame) -> Column | None:
    """Build a vector of log-transformed measures, standardized to mean 0 and variance 1.

    Return None if no measure varies between customers. The log transform keeps a few very large
    customers from dominating the clusters.
    """
    log_measures = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in MEASURES
    ]
    stats = activity.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_measures)
    ).first()
    if not any(stddev for _, stddev in stats):
        return None
    scaled = (
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_measures, stats)
    )
    return array_to_vector(array(*scaled))


CUSTOMER_ACTIVITY_SQL = f"""
SELECT custid, count(*) AS order_count, sum(totalcost) AS totalcost,
       (max(max(orderdate::DATE)) OVER () - max(orderdate::DATE))::INTEGER AS idle_days
FROM ({RECENT_ORDERS_SQL}) JOIN ({ORDER_TOTAL_COST_SQL}) USING (orderid)
WHERE custid IS NOT NULL GROUP BY custid
"""
