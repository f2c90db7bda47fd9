"""Apply source change logs (CDC) to a stored order dataset, rebuilding only the affected orders."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, IntegerType, LongType

from orderloom.functions.dates import TimestampLike
from orderloom.operators.changes import apply_changes
from orderloom.operators.keyed import distinct_keys, semi_join, semi_join_any
from orderloom.operators.reshape import union_by_name
from orderloom.plans.dataset import (
    DATASET_SPEC,
    ORDER_DATASET_SQL,
    ORDER_DIMENSIONS,
    described_batch,
)
from orderloom.plans.incremental import BATCH_NUMBER_SQL, BatchedDataset
from orderloom.plans.order_features import (
    ORDER_FEATURES_SQL,
    order_features,
    read_orders_and_lines,
)
from orderloom.plans.tables import (
    CATEGORIES,
    CHANGE_LOGS,
    DEFAULT_CUTOFF,
    LINES,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
    SUPPLIERS,
    OrderSources,
    ordered_on_or_after,
    id_column,
    recorded_before,
)
from orderloom.sinks.staging import Staging, scratch_staging
from orderloom.sources.base import Source, SparkSource

FACT_TABLES = (ORDERS, LINES)
LOOKUP_TABLES = tuple(table for table in SCHEMAS if table not in FACT_TABLES)

# Stored rows keep their foreign keys, so lookup changes can be applied without reading order lines.
_ID_COLUMNS = ("custid", "empid", "shipperid", "topproductid")
_FACT_COLUMNS = ("orderid", "orderdate", "shipcountry", "totalcost", *_ID_COLUMNS)
_STORED_SPEC = DATASET_SPEC.with_types(
    last_batch=IntegerType(),
    removed=BooleanType(),
    **dict.fromkeys(_ID_COLUMNS, LongType()),
)


def get_change_key(table: str) -> list[str]:
    """Return the key columns that match a change record to the rows it replaces."""
    return ["orderid", "productid"] if table == LINES else [id_column(table)]


@dataclass(frozen=True)
class CorrectedSource:
    """A source with its change log applied."""

    original: Source
    changes: Source
    key: Sequence[str]

    def read(self) -> DataFrame:
        return apply_changes(self.original.read(), self.changes.read(), self.key)

    def stored_columns(self) -> list[str]:
        return self.original.stored_columns()

    def where(self, condition: Column) -> Source:
        return SparkSource(self.read).where(condition)

    @contextmanager
    def matching(self, keys_df: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
        """Yield rows matching ``keys_df``. Change keys are immutable, so filters on them are pushed down."""
        if not set(key) <= set(self.key):
            yield semi_join(self.read(), keys_df, key)
            return
        with self.original.matching(keys_df, key) as original_df:
            with self.changes.matching(keys_df, key) as changes_df:
                yield apply_changes(original_df, changes_df, self.key)


def apply_change_logs(
    tables: OrderSources,
    until: TimestampLike | None = None,
    logs: Sequence[str] = tuple(SCHEMAS),
) -> OrderSources:
    """Return the sources with changes recorded before ``until`` applied to the tables in ``logs``."""
    time_filter = lit(True) if until is None else recorded_before(until)
    changes = {table: tables[CHANGE_LOGS[table]].where(time_filter) for table in logs}
    return tables.replacing(
        {t: CorrectedSource(tables[t], changes[t], get_change_key(t)) for t in logs}
    )


class CorrectedDataset(BatchedDataset):
    """The order dataset built from static source tables and the change logs of the tables in ``logs``.

    Each batch replaces all rows of the orders that changed directly, or whose customer, employee,
    shipper, top product, or top product's category or supplier changed. An order that is cancelled,
    redated before the cutoff or left without lines is soft-deleted; a later batch can restore it.
    """

    def __init__(
        self,
        tables: OrderSources,
        path: str,
        cutoff: TimestampLike | None = DEFAULT_CUTOFF,
        logs: Sequence[str] = tuple(SCHEMAS),
    ):
        tables.check_columns()
        super().__init__(
            tables, path, cutoff, _STORED_SPEC, [CHANGE_LOGS[table] for table in logs]
        )
        self._logs = logs

    def read(self) -> DataFrame:
        return self._current().select(*DATASET_SPEC.columns, "last_batch")

    def _current(self) -> DataFrame:
        return self.stored.read().where("NOT removed")

    def _build(self, end: datetime) -> int:
        tables = apply_change_logs(self._tables, end, self._logs)
        orders, lines = read_orders_and_lines(tables, self._cutoff)
        with described_batch(
            tables, orders.join(order_features(lines, orders=orders), "orderid")
        ) as enriched_df:
            return self._commit(enriched_df.withColumn("removed", lit(False)), end)

    def _merge(self, start: datetime, end: datetime) -> int:
        tables = apply_change_logs(self._tables, end, self._logs)
        in_batch = ~recorded_before(start) & recorded_before(end)
        changed_ids = {
            table: tables[CHANGE_LOGS[table]]
            .where(in_batch)
            .read()
            .select(id_column(table))
            for table in self._logs
        }
        with scratch_staging(tables.spark) as staging:
            facts, tombstones = self._redescribed(tables, changed_ids, staging), []
            if fact_ids := [
                changed_ids[table] for table in FACT_TABLES if table in changed_ids
            ]:
                order_ids = staging.write(
                    "Corrected", union_by_name(fact_ids).distinct()
                )
                with self._rebuilt(tables, order_ids) as rebuilt_df:
                    rebuilt_df = staging.write("Rebuilt", rebuilt_df)
                facts = [
                    rebuilt_df,
                    *(df.join(order_ids, "orderid", "left_anti") for df in facts),
                ]
                tombstones = [
                    order_ids.join(rebuilt_df, "orderid", "left_anti").withColumn(
                        "removed", lit(True)
                    )
                ]
            with described_batch(tables, union_by_name(facts)) as enriched_df:
                return self._commit(
                    union_by_name(
                        [enriched_df.withColumn("removed", lit(False)), *tombstones]
                    ),
                    end,
                )

    @contextmanager
    def _rebuilt(
        self, tables: OrderSources, order_ids: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield recomputed facts for the given orders that currently qualify for the dataset."""
        with (
            tables[ORDERS].matching(order_ids, ["orderid"]) as orders,
            tables[LINES].matching(order_ids, ["orderid"]) as lines,
        ):
            recent_orders = orders.where(ordered_on_or_after(self._cutoff))
            yield recent_orders.join(
                order_features(lines, narrowed=True), "orderid"
            ).select(*_FACT_COLUMNS)

    def _redescribed(
        self, tables: OrderSources, changed_ids: dict[str, DataFrame], staging: Staging
    ) -> list[DataFrame]:
        """Return stored facts of orders affected by lookup changes, or ``[]`` if no lookup logs are tracked."""
        ids_by_column = {
            id_column(table): changed_ids[table]
            for table in ORDER_DIMENSIONS
            if table in changed_ids
        }
        product_ids = [changed_ids[PRODUCTS]] if PRODUCTS in changed_ids else []
        if indirect_ids := [
            changed_ids[table]
            for table in (CATEGORIES, SUPPLIERS)
            if table in changed_ids
        ]:
            product_ids.append(
                semi_join_any(tables.read(PRODUCTS), indirect_ids).select("productid")
            )
        if product_ids:
            ids_by_column["topproductid"] = union_by_name(product_ids).toDF(
                "topproductid"
            )
        if not ids_by_column:
            return []
        # Stage the IDs so size estimates reflect them alone, not the full change logs and lookup tables.
        staged_ids = staging.write_all(
            {key: distinct_keys(ids, [key]) for key, ids in ids_by_column.items()}
        )
        affected_df = self.stored.read_chosen(
            lambda df: semi_join_any(df.where("NOT removed"), staged_ids)
        )
        return [affected_df.select(*_FACT_COLUMNS).distinct()]


def corrected_table_sql(table: str, until: str = "infinity") -> str:
    """Build DuckDB SQL for a table with the changes recorded before ``until`` applied."""
    changes = f"FROM {CHANGE_LOGS[table]} WHERE recordedat < TIMESTAMP '{until}'"
    join_condition = " AND ".join(
        f"t.{name} IS NOT DISTINCT FROM c.{name}" for name in get_change_key(table)
    )
    return f"""
    FROM main.{table} t ANTI JOIN ({changes}) c ON {join_condition}
    UNION ALL
    SELECT {", ".join(SCHEMAS[table].names)} {changes}
    QUALIFY NOT deleted AND row_number() OVER (
        PARTITION BY {", ".join(get_change_key(table))} ORDER BY recordedat DESC, changeid DESC) = 1
    """


def corrected_dataset_sql(tables: Sequence[str], until: str = "infinity") -> str:
    ctes = ", ".join(f"{t} AS ({corrected_table_sql(t, until)})" for t in tables)
    return f"WITH {ctes} FROM ({ORDER_DATASET_SQL})"


ORDER_CORRECTIONS_SQL = f"""
SELECT * REPLACE (coalesce(last_batch, 0) AS last_batch)
FROM ({corrected_dataset_sql(FACT_TABLES)})
LEFT JOIN (
    SELECT orderid, max({BATCH_NUMBER_SQL}) AS last_batch
    FROM (FROM src_order_changes UNION ALL BY NAME FROM src_line_changes) GROUP BY orderid
) USING (orderid)
"""

_DIRECTLY_AFFECTED_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT orderid, batch FROM ids JOIN (SELECT DISTINCT {id_column(table)}, "
    f"{BATCH_NUMBER_SQL} AS batch FROM {CHANGE_LOGS[table]}) USING ({id_column(table)})"
    for table in (*ORDER_DIMENSIONS, PRODUCTS)
)

_INDIRECTLY_AFFECTED_ORDERS_SQL = " UNION ALL ".join(
    f"SELECT orderid, {batch} FROM ids JOIN ({corrected_table_sql(PRODUCTS, end)}) USING (productid) "
    f"SEMI JOIN (FROM {CHANGE_LOGS[table]} WHERE {BATCH_NUMBER_SQL} = {batch}) "
    f"USING ({id_column(table)})"
    for batch, end in enumerate(["2017-11-01", "2017-12-01", "infinity"], start=1)
    for table in (CATEGORIES, SUPPLIERS)
)

LOOKUP_CHANGES_SQL = f"""
WITH ids AS (
    SELECT *, topproductid AS productid FROM src_orders JOIN ({ORDER_FEATURES_SQL}) USING (orderid)
)
SELECT * REPLACE (coalesce(last_batch, 0) AS last_batch)
FROM ({corrected_dataset_sql(LOOKUP_TABLES)})
LEFT JOIN (
    SELECT orderid, max(batch) AS last_batch
    FROM ({_DIRECTLY_AFFECTED_ORDERS_SQL} UNION ALL {_INDIRECTLY_AFFECTED_ORDERS_SQL}) GROUP BY orderid
) USING (orderid)
"""
