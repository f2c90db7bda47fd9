"""Tests for inline tables, temporary tables and the declared source tables."""

from decimal import Decimal

import pytest

from orderloom.plans.order_features import order_total_cost
from orderloom.plans.tables import LINES, ORDERS, SCHEMAS, OrderSources
from orderloom.sources.base import catalog_source, parquet_source
from orderloom.sources.inline import inline_table
from orderloom.sources.temp_tables import (
    drop_temp_table,
    read_temp_table,
    store_temp_table,
)
from tests.support import to_multiset, get_executed_plan


def test_inline_table_preserves_values_without_python_worker(spark):
    rows = [(number, f"it's ? {number}") for number in range(12)] + [(None, None)]
    df = inline_table(spark, rows, "n int, s string")
    assert df.dtypes == [("n", "int"), ("s", "string")] and to_multiset(
        df
    ) == to_multiset(rows)
    assert get_executed_plan(df).startswith("LocalTableScan")


def test_inline_table_enforces_schema(spark):
    assert inline_table(spark, [], "n int, s string").dtypes == [
        ("n", "int"),
        ("s", "string"),
    ]
    with pytest.raises(ValueError):
        inline_table(spark, [(1, "a"), (2,)], "n int, s string")


def test_temp_table_survives_source_overwrite_and_is_shared_across_sessions(
    spark, tmp_path
):
    spark.range(3).write.mode("overwrite").parquet(str(tmp_path))
    store_temp_table(spark.read.parquet(str(tmp_path)), "numbers")
    spark.range(50).write.mode("overwrite").parquet(str(tmp_path))
    assert to_multiset(read_temp_table(spark.newSession(), "numbers")) == to_multiset(
        [[0], [1], [2]]
    )
    assert drop_temp_table(spark, "numbers") and not drop_temp_table(spark, "numbers")


def test_job_reads_from_catalog_and_requires_only_its_input_tables(spark):
    query = "SELECT 1 AS OrderId, 2 AS productid, 2.5 AS unitprice, 2 AS qty, 0.1 AS discount"
    spark.sql(query).createOrReplaceTempView("narrow_lines")
    sources = OrderSources(
        spark, {LINES: catalog_source(spark, "narrow_lines", SCHEMAS[LINES])}
    )
    totals = order_total_cost(spark, sources)
    assert totals.dtypes[:2] == [("orderid", "bigint"), ("totalcost", "decimal(38,7)")]
    assert to_multiset(totals) == to_multiset([(1, Decimal("4.5"), 1, 0)])
    with pytest.raises(ValueError, match="no source is given for src_orders"):
        sources.read(ORDERS)


@pytest.mark.parametrize("kept_in", ["catalog", "files"])
def test_numeric_types_wider_than_declared_schema_keep_precision(
    spark, tmp_path, kept_in
):
    df = spark.sql(
        "SELECT 1 orderid, 2 productid, 1000.000001 unitprice, 40000 qty, 0.0625 discount"
    )
    df.createOrReplaceTempView("finer_lines")
    df.write.parquet(path := str(tmp_path / "finer lines"))
    source_spec = {
        "catalog": (catalog_source, "finer_lines"),
        "files": (parquet_source, path),
    }[kept_in]
    sources = OrderSources(
        spark, {LINES: source_spec[0](spark, source_spec[1], SCHEMAS[LINES])}
    )
    assert to_multiset(order_total_cost(spark, sources)) == to_multiset(
        [(1, Decimal("37500000.0375"), 1, 0)]
    )


def test_column_dropped_from_latest_files_is_reported_missing(spark, shop, tmp_path):
    orders = shop.read(ORDERS).drop("shipperid")
    orders.write.parquet(str(tmp_path / "shipperid=1"))
    source = parquet_source(spark, str(tmp_path), SCHEMAS[ORDERS])
    assert source.read().schema == SCHEMAS[ORDERS]
    orders.drop("orderdate").write.parquet(str(tmp_path / "shipperid=2"))
    assert "orderdate" not in source.stored_columns()
