"""Incrementally refresh a stored order dataset by rebuilding only the orders affected by new rows."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import IntegerType

from orderloom.functions.dates import TimestampLike, parse_moment
from orderloom.operators.constraints import TableSpec
from orderloom.operators.keyed import distinct_keys
from orderloom.operators.reshape import union_by_name
from orderloom.plans.dataset import (
    DATASET_SPEC,
    ORDER_DATASET_SQL,
    assembled_batch,
    order_dataset,
)
from orderloom.plans.order_features import order_features
from orderloom.plans.tables import (
    DEFAULT_CUTOFF,
    LINES,
    ORDERS,
    OrderSources,
    ordered_on_or_after,
    recorded_before,
)
from orderloom.sinks.batch_table import BatchTable
from orderloom.sinks.staging import scratch_staging

log = logging.getLogger(__name__)

_STORED_SPEC = DATASET_SPEC.with_types(last_batch=IntegerType())


class BatchedDataset(ABC):
    """A stored order dataset that tracks which batch last rebuilt each order.

    Each batch covers the rows recorded in the ``followed`` tables since the previous watermark.
    These tables must be append-only, and new rows must not have a ``recordedat`` earlier than a
    committed watermark.
    """

    def __init__(
        self,
        tables: OrderSources,
        path: str,
        cutoff: TimestampLike | None,
        spec: TableSpec,
        followed: Sequence[str],
    ):
        self._tables = tables
        self._cutoff = cutoff and parse_moment(cutoff).isoformat()
        self._followed = sorted(followed)
        self.stored = BatchTable(tables.spark, path, spec.schema, spec.key)

    def read(self) -> DataFrame:
        return self.stored.read()

    def current_until(self) -> datetime | None:
        """Return the last committed watermark. All rows recorded before it have been merged."""
        last_batch = self.stored.last_batch()
        if last_batch is None:
            return None
        metadata = json.loads(self.stored.note(last_batch))
        if metadata["cutoff"] != self._cutoff:
            raise ValueError(
                f"the stored orders are from {metadata['cutoff']} on, not {self._cutoff}"
            )
        if metadata.get("followed", self._followed) != self._followed:
            raise ValueError(
                f"the stored orders follow {metadata['followed']}, not {self._followed}"
            )
        return parse_moment(metadata["until"])

    def advance(
        self, until: TimestampLike | None = None, now: TimestampLike | None = None
    ) -> int | None:
        """Merge rows recorded before ``until`` (all rows by default) and return the batch number.

        If they are already merged, do nothing and return None. The watermark is capped at ``now``,
        the current time on the sources' clock, which defaults to this machine's time. Without the
        cap, a single future-dated row would mark every row up to its timestamp as merged.
        """
        start = self.current_until()
        now = parse_moment(now or datetime.now())
        end = (
            self._after_newest_row(start, now)
            if until is None
            else min(parse_moment(until), now)
        )
        if end is None or (start is not None and end <= start):
            return None
        return self._build(end) if start is None else self._merge(start, end)

    @abstractmethod
    def _build(self, end: datetime) -> int:
        """Commit the initial batch, a full load of all orders."""

    @abstractmethod
    def _merge(self, start: datetime, end: datetime) -> int:
        """Commit an incremental batch containing only the affected orders."""

    def _recorded_since(self, start: datetime | None, *columns: str) -> DataFrame:
        is_new = lit(True) if start is None else ~recorded_before(start)
        new_dfs = (self._tables[table].where(is_new).read() for table in self._followed)
        return union_by_name(df.select("recordedat", *columns) for df in new_dfs)

    def _after_newest_row(
        self, start: datetime | None, now: datetime
    ) -> datetime | None:
        is_past = recorded_before(now)
        agg_exprs = F.max(when(is_past, col("recordedat"))), count_if(~is_past)
        max_recorded_at, future_count = (
            self._recorded_since(start).agg(*agg_exprs).first()
        )
        if future_count:
            log.warning(
                "%d rows are stamped after %s and wait until their time",
                future_count,
                now,
            )
        return max_recorded_at and max_recorded_at + timedelta(microseconds=1)

    def _commit(self, df: DataFrame, end: datetime) -> int:
        last_batch = self.stored.last_batch()
        batch_number = 0 if last_batch is None else last_batch + 1
        metadata = json.dumps(
            {
                "until": end.isoformat(),
                "cutoff": self._cutoff,
                "followed": self._followed,
            }
        )
        self.stored.commit(
            batch_number, df.withColumn("last_batch", lit(batch_number)), metadata
        )
        log.info("merged batch %d, of the rows recorded before %s", batch_number, end)
        return batch_number


class IncrementalDataset(BatchedDataset):
    """An incrementally updated order dataset. Orders and lines may arrive in any order."""

    def __init__(
        self,
        tables: OrderSources,
        path: str,
        cutoff: TimestampLike | None = DEFAULT_CUTOFF,
    ):
        tables.check_columns(also=["recordedat"])
        super().__init__(tables, path, cutoff, _STORED_SPEC, (ORDERS, LINES))

    def _build(self, end: datetime) -> int:
        snapshot = self._tables.as_of(end)
        return self._commit(order_dataset(snapshot.spark, snapshot, self._cutoff), end)

    def _merge(self, start: datetime, end: datetime) -> int:
        """Recompute the affected orders from all their rows as of ``end`` and upsert them."""
        snapshot = self._tables.as_of(end)
        new_rows = self._recorded_since(start, "orderid").where(recorded_before(end))
        recent_orders = snapshot[ORDERS].where(ordered_on_or_after(self._cutoff))
        with scratch_staging(snapshot.spark) as staging:
            affected_keys = staging.write(
                "Touched", distinct_keys(new_rows, ["orderid"])
            )
            with (
                recent_orders.matching(affected_keys, ["orderid"]) as orders,
                snapshot[LINES].matching(affected_keys, ["orderid"]) as lines,
                assembled_batch(
                    snapshot, orders, order_features(lines, narrowed=True)
                ) as batch_df,
            ):
                return self._commit(batch_df, end)


BATCH_NUMBER_SQL = """
CASE WHEN recordedat < TIMESTAMP '2017-10-01' THEN 0
     WHEN recordedat < TIMESTAMP '2017-11-01' THEN 1
     WHEN recordedat < TIMESTAMP '2017-12-01' THEN 2 ELSE 3 END
"""

INCREMENTAL_REFRESH_UPSERT_SQL = f"""
SELECT *
FROM ({ORDER_DATASET_SQL})
JOIN (
    SELECT orderid, max({BATCH_NUMBER_SQL}) AS last_batch
    FROM (SELECT orderid, recordedat FROM src_orders
          UNION ALL SELECT orderid, recordedat FROM src_lines)
    GROUP BY orderid
) USING (orderid)
"""
