"""Maintain the order dataset from a stream of orders and a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderloom.concurrency import run_concurrently
from orderloom.functions.dates import TimestampLike
from orderloom.operators.keyed import semi_join
from orderloom.operators.reshape import union_by_name
from orderloom.plans.dataset import DATASET_SPEC, assembled_batch
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    LINES,
    ORDERS,
    SCHEMAS,
    OrderSources,
    get_core_columns,
    ordered_on_or_after,
)
from orderloom.sinks.batch_table import BatchTable
from orderloom.sinks.staging import Staging, scratch_staging
from orderloom.streaming.base import StreamJob
from orderloom.streaming.features import RunningSubtotals

_ORDERS_SCHEMA = StructType(
    [SCHEMAS[ORDERS][name] for name in get_core_columns(ORDERS)]
)


class OrderDatasetStream(StreamJob):
    """Rebuild an order's rows whenever the order or one of its lines arrives, in any sequence.

    A stream-stream join is append-only and would need a watermark. Instead, both sides are stored
    as they arrive, and each micro-batch upserts the rows of the affected orders.
    """

    def __init__(
        self, tables: OrderSources, path: str, cutoff: TimestampLike = DEFAULT_CUTOFF
    ):
        super().__init__(tables.spark, path)
        self._tables = tables
        self._cutoff = cutoff
        self.tallies = RunningSubtotals(self.spark, self._path("tallies"))
        self.orders = BatchTable(
            self.spark,
            self._path("orders"),
            _ORDERS_SCHEMA,
            condense=lambda df: df.orderBy("orderid"),
        )
        self.dataset = BatchTable(
            self.spark, self._path("dataset"), DATASET_SPEC.schema, DATASET_SPEC.key
        )

    def read(self) -> DataFrame:
        return self.dataset.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of orders and lines. A replay skips completed commits."""
        new_orders, new_subtotals = run_concurrently(
            self.spark,
            [
                lambda: self._add_orders(batch_id, batch_df.where("is_order")),
                lambda: self.tallies.add(batch_id, batch_df.where("NOT is_order")),
            ],
        )
        with scratch_staging(self.spark) as staging:
            orders = self._touched_orders(batch_id, new_orders, new_subtotals, staging)
            # Lines whose order predates the cutoff or has not arrived stay in the subtotals but need no features.
            features = self.tallies.features_of(orders.select("orderid"))
            with assembled_batch(self._tables, orders, features) as dataset_df:
                self.dataset.commit(batch_id, dataset_df)

    def _touched_orders(
        self,
        batch_id: int,
        new_orders: DataFrame,
        new_subtotals: DataFrame,
        staging: Staging,
    ) -> DataFrame:
        """Return the batch's new orders, which need no lookup, and earlier ones it references."""
        if batch_id == 0:
            return new_orders
        affected_ids = new_orders.select("orderid").union(
            new_subtotals.select("orderid")
        )
        prior_orders = self.orders.read_before(batch_id)
        if prior_orders is None:
            return staging.write(
                "Touched", semi_join(self.orders.read(), affected_ids, ["orderid"])
            )
        return new_orders.unionByName(
            staging.write("Touched", semi_join(prior_orders, affected_ids, ["orderid"]))
        )

    def _add_orders(self, batch_id: int, orders: DataFrame) -> DataFrame:
        self.orders.commit(batch_id, orders.sortWithinPartitions("orderid"))
        return self.orders.read_batch(batch_id)

    def _writer(self, orders: DataFrame, lines: DataFrame) -> DataStreamWriter:
        recent_orders = orders.where(ordered_on_or_after(self._cutoff))
        combined_stream = union_by_name(
            [
                recent_orders.selectExpr(*get_core_columns(ORDERS), "true AS is_order"),
                lines.selectExpr(*get_core_columns(LINES), "false AS is_order"),
            ]
        )
        return combined_stream.writeStream.foreachBatch(self.apply)
