"""Store the order dataset partitioned by month, so that individual months can be backfilled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from orderloom.functions.dates import (
    TimestampLike,
    truncate_to_month,
    month_range,
    next_month,
    parse_moment,
)
from orderloom.plans.dataset import DATASET_SPEC, order_dataset
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    ORDERS,
    OrderSources,
    ordered_on_or_after,
)
from orderloom.sinks.monthly_table import MonthlyTable


def open_monthly_dataset(spark: SparkSession, path: str) -> MonthlyTable:
    """Open the stored order dataset, partitioned by ``order_month``."""
    return MonthlyTable(
        spark,
        path,
        DATASET_SPEC.with_types(order_month=DateType()).schema,
        "order_month",
    )


def write_all_months(
    tables: OrderSources, target: MonthlyTable, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> None:
    """Overwrite the entire stored dataset."""
    target.replace_all(_build_monthly_dataset(tables, cutoff))


def backfill_months(
    tables: OrderSources,
    target: MonthlyTable,
    first_month: TimestampLike,
    last_month: TimestampLike,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
) -> None:
    """Rebuild only the partitions from ``first_month`` to ``last_month``, inclusive."""
    months = month_range(first_month, last_month)
    orders_before_end = tables[ORDERS].where(
        ~ordered_on_or_after(next_month(months[-1]))
    )
    start = max(parse_moment(months[0]), parse_moment(cutoff))
    target.replace_months(
        _build_monthly_dataset(tables.replacing({ORDERS: orders_before_end}), start),
        months,
    )


def _build_monthly_dataset(tables: OrderSources, cutoff: TimestampLike) -> DataFrame:
    tables.check_columns()
    df = order_dataset(tables.spark, tables, cutoff)
    return df.withColumn("order_month", truncate_to_month("orderdate"))
