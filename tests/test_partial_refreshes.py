"""Tests for incremental merges and backfills."""

from datetime import datetime

import pytest

from orderloom.plans.backfill import (
    backfill_months,
    open_monthly_dataset,
    write_all_months,
)
from orderloom.plans.corrections import (
    LOOKUP_TABLES,
    CorrectedDataset,
    apply_change_logs,
)
from orderloom.plans.dataset import order_dataset
from orderloom.plans.incremental import IncrementalDataset
from orderloom.plans.tables import CUSTOMERS, LINES, ORDERS, OrderSources
from orderloom.sources.base import dataframe_source
from tests import made_up
from tests.made_up import make_line, make_order
from tests.support import (
    to_multiset,
    failing_rows,
    get_parquet_mtimes,
    record_staging_scans,
    write_table,
    write_tables,
)

MAY, JUNE, JULY = (datetime(2017, month, 1) for month in (5, 6, 7))


@pytest.fixture
def tables(spark, tmp_path):
    """Order 1 is complete in May, order 2 has a late-arriving line, and order 3 arrives after its line."""
    rows_by_table = made_up.make_shop_tables()
    rows_by_table[ORDERS] = [
        make_order(1, "2017-04-30", recorded=MAY),
        make_order(2, "2017-05-01", recorded=MAY),
        make_order(3, "2017-06-30 23:59:59", recorded=JULY),
    ]
    rows_by_table[LINES] = [
        make_line(1, 3, "1", recorded=MAY),
        make_line(2, 3, "2", recorded=MAY),
        make_line(2, 9, "20", recorded=JUNE),
        make_line(3, 9, "3", recorded=MAY),
    ]
    return OrderSources.from_folder(
        spark, write_tables(tmp_path / "sources", rows_by_table)
    )


def read_totals(dataset, *extra_columns):
    return to_multiset(dataset.read().select("orderid", "totalcost", *extra_columns))


def test_each_batch_upserts_only_affected_orders(tables, tmp_path):
    dataset = IncrementalDataset(tables, str(tmp_path / "stored"))
    assert dataset.advance(JUNE) == 0
    assert read_totals(dataset, "last_batch") == to_multiset([(1, 1, 0), (2, 2, 0)])
    initial_mtimes = get_parquet_mtimes(tmp_path / "stored")

    assert (dataset.advance(JULY), dataset.advance()) == (1, 2)
    assert read_totals(dataset, "last_batch") == to_multiset(
        [(1, 1, 0), (2, 22, 1), (3, 3, 2)]
    )
    assert [row.orderid for row in dataset.stored.read_batch(1).collect()] == [2]
    final_mtimes = get_parquet_mtimes(tmp_path / "stored")
    assert initial_mtimes.items() <= final_mtimes.items()

    assert (dataset.advance(), dataset.advance(JULY)) == (None, None)
    assert get_parquet_mtimes(tmp_path / "stored") == final_mtimes


def test_merge_resumes_from_last_committed_batch(tables, tmp_path):
    path = str(tmp_path / "stored")
    IncrementalDataset(tables, path).advance(JUNE)
    failing_sources = tables.replacing(
        {CUSTOMERS: dataframe_source(failing_rows(tables.read(CUSTOMERS)))}
    )
    with pytest.raises(Exception, match="is not true"):
        IncrementalDataset(failing_sources, path).advance(JULY)

    with pytest.raises(ValueError, match="from 2016-05-01"):
        IncrementalDataset(tables, path, cutoff="20150101").advance()
    resumed = IncrementalDataset(tables, path)
    assert resumed.current_until() == JUNE and resumed.advance() == 1
    assert read_totals(resumed) == to_multiset([(1, 1), (2, 22), (3, 3)])


def test_backfill_rebuilds_only_requested_months(spark, tables, tmp_path):
    dataset = open_monthly_dataset(spark, str(tmp_path / "months"))
    write_all_months(tables.as_of(JUNE), dataset)
    initial_mtimes = get_parquet_mtimes(tmp_path / "months")
    for _ in range(2):
        backfill_months(tables, dataset, JUNE, "20170615")
    assert read_totals(dataset) == to_multiset([(1, 1), (2, 2), (3, 3)])
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path / "months").items()

    backfill_months(tables, dataset, "20170401", MAY, cutoff=MAY)
    assert read_totals(dataset) == to_multiset([(2, 22), (3, 3)])


def test_future_dated_row_does_not_block_other_rows(spark, tmp_path, caplog):
    rows_by_table = made_up.make_shop_tables()
    rows_by_table[LINES] += [
        make_line(404, 3, "1", recorded=datetime(2999, 1, 1)),
        make_line(20, 3, "1"),
    ]
    sources = OrderSources.from_folder(spark, write_tables(tmp_path, rows_by_table))
    dataset = IncrementalDataset(sources, str(tmp_path / "stored"))
    assert dataset.advance() == 0 and "1 rows are stamped after" in caplog.text
    orders = [*rows_by_table[ORDERS], make_order(20, "2017-05-01", recorded=MAY)]
    write_table(tmp_path / f"{ORDERS}.parquet", ORDERS, orders)
    assert dataset.advance() == 1 and dataset.read().count() == 6
    assert (
        dataset.advance("29990601", now=JULY) == 2 and dataset.current_until() == JULY
    )


def test_applying_all_change_logs_matches_full_rebuild_after_each_batch(
    spark, folders, tmp_path
):
    sources = OrderSources.from_folder(spark, folders["awkward"])
    for batch_id, end in enumerate([MAY, JULY, None]):
        previous_mtimes = get_parquet_mtimes(tmp_path)
        dataset = CorrectedDataset(sources, str(tmp_path))
        assert (
            dataset.advance(end) == batch_id
            and previous_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
        )
        assert to_multiset(dataset.read().drop("last_batch")) == to_multiset(
            order_dataset(spark, apply_change_logs(sources, end))
        )
    assert dataset.advance() is None
    with pytest.raises(ValueError, match="follow"):
        CorrectedDataset(sources, str(tmp_path), logs=[ORDERS]).advance()


def test_finds_orders_affected_by_lookup_changes_in_one_scan(
    spark, folders, tmp_path, monkeypatch
):
    sources = OrderSources.from_folder(spark, folders["troubled"])
    scans = record_staging_scans(monkeypatch)
    dataset = CorrectedDataset(sources, str(tmp_path), logs=LOOKUP_TABLES)
    for end in ("20171001", "20171101", "20171201"):
        dataset.advance(end)
    assert (
        scans["Featured"]["batches=0-0"] == 1
        and scans["topproductid"]["src_products.parquet"] == 1
    )
    rebuilt_df = order_dataset(spark, apply_change_logs(sources, logs=LOOKUP_TABLES))
    assert to_multiset(dataset.read().drop("last_batch")) == to_multiset(rebuilt_df)
