"""Incremental extracts driven by a stream of orders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderloom.functions.dates import TimestampLike
from orderloom.operators.keyed import distinct_keys, semi_join
from orderloom.plans.dataset import (
    DATASET_SPEC,
    ENRICHED_COLUMNS,
    prefilter_lookups,
    get_dimension_references,
    join_order_dimensions,
)
from orderloom.plans.tables import (
    CUSTOMERS,
    DEFAULT_CUTOFF,
    SCHEMAS,
    OrderSources,
    ordered_on_or_after,
)
from orderloom.sinks.batch_table import BatchTable
from orderloom.sinks.staging import scratch_staging
from orderloom.streaming.base import StreamJob


class EnrichedOrderStream(StreamJob):
    """Append incoming orders enriched with shipper, customer and employee attributes.

    The job is stateless and has no watermark, so late orders are never dropped. Each micro-batch
    fetches only the lookup rows it references and is sampled separately for hot keys.
    """

    def __init__(
        self, tables: OrderSources, path: str, cutoff: TimestampLike = DEFAULT_CUTOFF
    ):
        super().__init__(tables.spark, path)
        self._tables = tables
        self._cutoff = cutoff
        schema = StructType([DATASET_SPEC.schema[name] for name in ENRICHED_COLUMNS])
        self.orders = BatchTable(self.spark, self._path("orders"), schema)

    def read(self) -> DataFrame:
        return self.orders.read()

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        with scratch_staging(self.spark) as staging:
            orders = staging.write("Orders", orders)
            dimensions = prefilter_lookups(
                staging, *get_dimension_references(self._tables, orders)
            )
            self.orders.commit(batch_id, join_order_dimensions(orders, *dimensions))

    def _writer(self, orders: DataFrame) -> DataStreamWriter:
        return orders.where(ordered_on_or_after(self._cutoff)).writeStream.foreachBatch(
            self.apply
        )


class CustomerExtractStream(StreamJob):
    """Extract each customer's rows once, when the first order referencing them arrives.

    Customers are deduplicated against the extract itself. Unlike streaming ``dropDuplicates``,
    this needs no unbounded state store and pre-aggregates hot customer keys before the shuffle.
    """

    def __init__(
        self, tables: OrderSources, path: str, cutoff: TimestampLike = DEFAULT_CUTOFF
    ):
        super().__init__(tables.spark, path)
        self._source = tables[CUSTOMERS]
        self._cutoff = cutoff
        self.customers = BatchTable(
            self.spark, self._path("customers"), SCHEMAS[CUSTOMERS]
        )

    def read(self) -> DataFrame:
        return self.customers.read()

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        """Fetch the customers referenced by this micro-batch that are not yet in the extract."""
        referenced_ids = distinct_keys(orders, ["custid"])
        existing_ids = semi_join(
            self.customers.read().select("custid"), orders, ["custid"]
        )
        new_ids = referenced_ids.join(existing_ids.distinct(), "custid", "left_anti")
        with self._source.matching(new_ids, ["custid"]) as customers:
            self.customers.commit(batch_id, customers)

    def _writer(self, orders: DataFrame) -> DataStreamWriter:
        customer_ids = orders.where(ordered_on_or_after(self._cutoff)).select("custid")
        return customer_ids.writeStream.foreachBatch(self.apply)
