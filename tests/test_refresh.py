"""Tests for the daily refresh and its failure modes, using hand-computed expected results."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from orderloom.plans.dataset import build_order_dataset
from orderloom.plans.diagnosis import rejection_causes
from orderloom.plans.extracts import (
    Stage,
    collect_customers,
    extract_orders,
    open_staging,
    stage_order_list,
)
from orderloom.plans.history import history_load_with_quarantine
from orderloom.plans.tables import (
    CUSTOMERS,
    DEFAULT_CUTOFF,
    LINES,
    ORDERS,
    SCHEMAS,
    SHIPPERS,
)
from orderloom.sources.base import SparkSource, parquet_source
from tests.support import to_multiset


def make_failing_source():
    return SparkSource(
        lambda: pytest.fail("a finished extract was read from its source again")
    )


def test_steps_in_same_run_reuse_staged_extracts(spark, shop, tmp_path):
    def open_run_staging():
        return open_staging(spark, DEFAULT_CUTOFF, str(tmp_path), "tuesday")

    for _ in range(2):
        assert extract_orders(spark, shop, staging=open_run_staging()).count() == 6
    failing_sources = shop.replacing({ORDERS: make_failing_source()})
    customers = collect_customers(spark, failing_sources, staging=open_run_staging())
    assert {row.custid for row in customers.collect()} == {10, 11}
    assert Path(customers.inputFiles()[0]).parent.name == Stage.CUSTOMERS
    shipper_ids = stage_order_list(
        spark, failing_sources, staging=open_run_staging(), columns=["shipperid"]
    )
    assert to_multiset(shipper_ids) == to_multiset([[1]] * 5 + [[9]])


@pytest.mark.parametrize(
    "job, table, column",
    [(extract_orders, ORDERS, "orderdate"), (build_order_dataset, LINES, "discount")],
)
def test_step_raises_on_missing_column_instead_of_reading_nulls(
    spark, shop, tmp_path, job, table, column
):
    path = str(tmp_path / "renamed")
    shop.read(table).withColumnRenamed(column, "other").write.parquet(path)
    with pytest.raises(AnalysisException, match=column):
        job(spark, shop.replacing({table: parquet_source(spark, path, SCHEMAS[table])}))
