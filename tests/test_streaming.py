"""Tests that streaming results match batch results regardless of arrival order, batch size or restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plans.dataset import ENRICH_ORDERS_SQL, ORDER_DATASET_SQL
from orderloom.plans.extracts import COLLECT_CUSTOMERS_SQL
from orderloom.plans.order_features import ORDER_FEATURES_SQL
from orderloom.plans.tables import LINES, ORDERS, OrderSources
from orderloom.streaming.base import read_file_stream
from orderloom.streaming.dataset import OrderDatasetStream
from orderloom.streaming.extracts import CustomerExtractStream, EnrichedOrderStream
from orderloom.streaming.features import OrderFeatureStream
from tests import made_up
from tests.made_up import make_line, make_order
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    record_staging_scans,
    run_sql,
    write_table,
    write_tables,
)

NUM_PARTS = 3


class FileStreamFeeder:
    """Feed a folder's orders and order lines to file streams as part files of randomly ordered rows."""

    def __init__(self, spark, folder, root):
        self.folder, self.root = folder, root
        self.tables = OrderSources.from_folder(spark, folder)
        self.path = str(root / "job")
        for table in (ORDERS, LINES):
            (root / table).mkdir()
        self.orders, self.lines = (
            read_file_stream(spark, root / name, name, files_per_batch=1)
            for name in (ORDERS, LINES)
        )

    def land(self, table, *parts):
        rows = run_sql(self.folder, f"FROM {table}")
        random.Random(0).shuffle(rows)
        for part in parts:
            write_table(
                self.root / table / f"{part}.parquet", table, rows[part::NUM_PARTS]
            )


@pytest.fixture(params=["awkward", "lopsided", "empty"])
def feed(request, spark, folders, tmp_path):
    if request.param == "lopsided":
        request.getfixturevalue("nothing_is_small")
    return FileStreamFeeder(spark, folders[request.param], tmp_path)


def run_until_injected_failure(job, table, streams, after_commit):
    """Run the job with a failure injected just before or just after its next commit to the table."""
    original_commit = table.commit

    def fail_on_commit(batch_id, df):
        if after_commit:
            original_commit(batch_id, df)
        raise RuntimeError("made-up stop")

    table.commit = fail_on_commit
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job.catch_up(*streams)


def test_enriched_orders_are_appended_exactly_once(feed):
    assert EnrichedOrderStream(feed.tables, feed.path).read().count() == 0
    for parts in ([0, 1], [2], []):
        feed.land(ORDERS, *parts)
        job = EnrichedOrderStream(feed.tables, feed.path)
        job.catch_up(feed.orders)
    assert_matches_sql(job.read(), feed.folder, ENRICH_ORDERS_SQL)


def test_customer_extract_is_idempotent_on_batch_replay(feed):
    feed.land(ORDERS, 0)
    failing_job = CustomerExtractStream(feed.tables, feed.path)
    run_until_injected_failure(
        failing_job, failing_job.customers, [feed.orders], after_commit=True
    )
    feed.land(ORDERS, 1, 2)
    job = CustomerExtractStream(feed.tables, feed.path)
    job.catch_up(feed.orders)
    assert job.customers.last_batch() == 2
    assert_matches_sql(job.read(), feed.folder, COLLECT_CUSTOMERS_SQL)


def test_lines_are_not_double_counted_after_failure_between_commits(spark, feed):
    feed.land(LINES, 0)
    OrderFeatureStream(spark, feed.path).catch_up(feed.lines)
    feed.land(LINES, 1, 2)
    failing_job = OrderFeatureStream(spark, feed.path)
    run_until_injected_failure(
        failing_job, failing_job.features, [feed.lines], after_commit=False
    )
    job = OrderFeatureStream(spark, feed.path)
    job.tallies.table.compact()
    job.catch_up(feed.lines)
    assert_matches_sql(job.read(), feed.folder, ORDER_FEATURES_SQL)


def test_lines_can_arrive_before_or_after_their_orders(feed):
    streams = [feed.orders, feed.lines]
    feed.land(LINES, 0)
    initial_job = OrderDatasetStream(feed.tables, feed.path)
    initial_job.catch_up(*streams)
    assert initial_job.read().count() == 0

    feed.land(ORDERS, 0, 1, 2)
    feed.land(LINES, 1, 2)
    failing_job = OrderDatasetStream(feed.tables, feed.path)
    run_until_injected_failure(
        failing_job, failing_job.orders, streams, after_commit=False
    )
    job = OrderDatasetStream(feed.tables, feed.path)
    job.catch_up(*streams)
    assert_matches_sql(job.read(), feed.folder, ORDER_DATASET_SQL)


def test_salts_customer_key_that_becomes_skewed_in_later_batch(
    spark, folders, tmp_path, nothing_is_small
):
    feed = FileStreamFeeder(spark, folders["shop"], tmp_path)
    salted_per_batch = []
    job = EnrichedOrderStream(feed.tables, feed.path)
    job.orders.commit = lambda _, df: salted_per_batch.append(
        bool(re.search(r"custid\S+ _salt", get_executed_plan(df)))
    )
    for batch_name, customer_ids in {
        "calm": range(300),
        "busy": [10] * 100 + [*range(200)],
    }.items():
        orders = [
            make_order(order_id, "2017-01-01", customer_id)
            for order_id, customer_id in enumerate(customer_ids)
        ]
        write_table(tmp_path / ORDERS / f"{batch_name}.parquet", ORDERS, orders)
        job.catch_up(feed.orders)
    assert salted_per_batch == [False, True]


def test_looks_up_only_prior_orders_and_scans_aggregates_once(
    spark, tmp_path, monkeypatch
):
    # Order 1 is duplicated, 2 arrives after its line, 3 has a late line, 4 predates the cutoff and 404 never arrives.
    first_batch = {
        ORDERS: [
            make_order(1, "2017-01-01"),
            make_order(3, "2017-01-03", None),
            make_order(4, "2015-01-01"),
        ],
        LINES: [
            make_line(1, 3, "1"),
            make_line(2, 9, "2"),
            make_line(3, None, None),
            make_line(None, 3, "1"),
        ],
    }
    second_batch = {
        ORDERS: [
            make_order(1, "2017-01-01"),
            make_order(2, "2017-01-02", country=None),
            make_order(None, "2017-01-01"),
        ],
        LINES: [
            make_line(3, 9, "3"),
            make_line(3, 9, "3"),
            make_line(4, 3, "4"),
            make_line(404, 3, "1"),
        ],
    }
    full_tables = made_up.make_shop_tables() | {
        table: first_batch[table] + second_batch[table] for table in first_batch
    }
    feed = FileStreamFeeder(
        spark, write_tables(tmp_path / "whole", full_tables), tmp_path
    )
    scans = record_staging_scans(monkeypatch)
    job = OrderDatasetStream(feed.tables, feed.path)
    streams = [feed.orders, feed.lines]
    for table, rows in first_batch.items():
        write_table(tmp_path / table / "first.parquet", table, rows)
    job.catch_up(*streams)
    assert "Touched" not in scans
    assert scans["Featured"] == {
        "batches=0-0": 3
    }, "the orders, their ids and the tallies"

    for table, rows in second_batch.items():
        write_table(tmp_path / table / "second.parquet", table, rows)
    run_until_injected_failure(job, job.dataset, streams, after_commit=False)
    assert scans["Touched"] == {
        "batches=0-0": 1,
        "batches=1-1": 2,
    }, "earlier orders, and both new id lists"

    job = OrderDatasetStream(feed.tables, feed.path)
    job.orders.compact()
    job.catch_up(*streams)
    assert_matches_sql(job.read(), feed.folder, ORDER_DATASET_SQL)
