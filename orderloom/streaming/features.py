"""Incrementally update each order's total cost and most frequent product as its lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType

from orderloom.functions.money import EXACT_TOTAL_TYPE
from orderloom.operators.keyed import semi_join
from orderloom.plans.order_features import (
    merge_subtotals,
    aggregate_product_subtotals,
    compute_features_from_subtotals,
)
from orderloom.plans.tables import LINES, get_core_columns, build_schema
from orderloom.sinks.batch_table import BatchTable
from orderloom.streaming.base import StreamJob

_LONG = LongType()
_SUBTOTALS_SCHEMA = build_schema(
    orderid=_LONG, productid=_LONG, line_count=_LONG, cost=EXACT_TOTAL_TYPE
)
_FEATURES_SCHEMA = build_schema(
    orderid=_LONG, line_count=_LONG, totalcost=EXACT_TOTAL_TYPE, topproductid=_LONG
)


class RunningSubtotals:
    """Running line counts and cost subtotals per order and product.

    A line may arrive months after the rest of its order, so state can never expire. Subtotals are
    therefore stored in Parquet rather than in executor state. They are sorted by order ID so that
    a micro-batch reads only the ID ranges it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, _SUBTOTALS_SCHEMA, condense=_condense)

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Aggregate and commit a batch of lines idempotently, and return its subtotals."""
        self.table.commit(
            batch_id, aggregate_product_subtotals(lines).sortWithinPartitions("orderid")
        )
        return self.table.read_batch(batch_id)

    def features_of(self, orders: DataFrame) -> DataFrame:
        """Compute features for the order IDs in ``orders`` from all lines received so far."""
        subtotals = semi_join(self.table.read(), orders, ["orderid"])
        return compute_features_from_subtotals(merge_subtotals(subtotals))


class OrderFeatureStream(StreamJob):
    """Upsert ``line_count``, ``totalcost`` and ``topproductid`` for orders with new lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.tallies = RunningSubtotals(spark, self._path("tallies"))
        self.features = BatchTable(
            spark, self._path("features"), _FEATURES_SCHEMA, key=["orderid"]
        )

    def read(self) -> DataFrame:
        return self.features.read()

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. If interrupted between the two commits, a replay skips the first."""
        new_subtotals = self.tallies.add(batch_id, lines)
        self.features.commit(batch_id, self.tallies.features_of(new_subtotals))

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.select(*get_core_columns(LINES)).writeStream.foreachBatch(
            self.apply
        )


def _condense(tallies: DataFrame) -> DataFrame:
    return merge_subtotals(tallies).orderBy("orderid", "productid")
