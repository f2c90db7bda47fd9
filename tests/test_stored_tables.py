"""Tests for Parquet tables that are overwritten in full, by key or by monthly partition."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from orderloom.sinks.batch_table import BatchTable
from orderloom.sinks.monthly_table import MonthlyTable
from orderloom.sinks.parquet_table import LoadFolders
from orderloom.sources.inline import inline_table
from tests.support import to_multiset, failing_rows, get_parquet_mtimes

COLUMNS = "id long, name string"
APRIL, MAY, JUNE = (date(2017, month, 1) for month in (4, 5, 6))


@pytest.fixture
def schema(spark):
    return StructType.fromDDL(COLUMNS)


@pytest.fixture
def named(spark):
    return lambda *rows: inline_table(spark, rows, COLUMNS)


def test_readers_see_consistent_snapshot_after_failed_load(
    spark, tmp_path, schema, named
):
    table = LoadFolders(spark, str(tmp_path), schema)
    assert table.read().count() == 0 and table.superseded_paths() == []
    first_load_df = table.replace(named((1, "first")))
    first_path = table.current_path()
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_rows(named((2, "broken"))))
    assert to_multiset(table.read()) == to_multiset([(1, "first")])
    table.replace(named((3, "third")))
    assert to_multiset(table.read()) == to_multiset([(3, "third")]) and to_multiset(
        first_load_df
    ) == to_multiset([(1, "first")])
    assert (
        table.superseded_paths()[0] == first_path and len(table.superseded_paths()) == 2
    )


@pytest.mark.parametrize("merge_every", [2, 3, 16])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, schema, named, merge_every
):
    table = BatchTable(spark, str(tmp_path), schema, ["id"], merge_every)
    table.commit(0, named((1, "a"), (2, "a"), (2, "b"), (3, "a")))
    table.commit(1, named((2, "c"), (4, "c")))
    table.commit(2, named())
    table.commit(10, named((4, "d"), (4, "d"), (3, "d")))
    expected = to_multiset([(1, "a"), (2, "c"), (3, "d"), (4, "d"), (4, "d")])
    assert to_multiset(table.read()) == expected and table.last_batch() == 10
    assert to_multiset(spark.read.parquet(table.compact())) == expected


def test_upsert_preserves_rows_outside_updated_key_range(
    spark, tmp_path, schema, named, nothing_is_small
):
    table = BatchTable(spark, str(tmp_path), schema, ["id"])
    unchanged_rows = [(None, "a"), (1, "a"), (3, "a"), (5, "a")]
    table.commit(0, named(*unchanged_rows, (2, "a"), (4, "a")))
    table.commit(1, named((2, "b"), (4, "b")))
    assert to_multiset(table.read()) == to_multiset(
        [*unchanged_rows, (2, "b"), (4, "b")]
    )


def test_filtered_read_excludes_superseded_rows(spark, tmp_path, schema, named):
    def filter_rows(df):
        return df.where("name = 'a'")

    table = BatchTable(spark, str(tmp_path), schema, ["id"])
    assert table.read_chosen(filter_rows).count() == 0
    table.commit(
        0,
        named((None, "a"), (1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, None)),
    )
    table.commit(1, named((None, "a"), (2, "b"), (3, "a"), (4, "a")))
    table.commit(2, named())
    table.commit(3, named((4, "a"), (4, "b")))
    expected = [(None, "a"), (None, "a"), (1, "a"), (1, "a"), (3, "a"), (4, "a")]
    assert (
        to_multiset(table.read_chosen(filter_rows))
        == to_multiset(expected)
        == to_multiset(filter_rows(table.read()))
    )


def test_replayed_batch_is_skipped_and_failed_batch_can_be_retried(
    spark, tmp_path, schema, named
):
    table = BatchTable(spark, str(tmp_path), schema)
    table.commit(0, named((1, "a")), note="first")
    original_mtimes = get_parquet_mtimes(tmp_path)
    table.commit(0, named((1, "again")), note="again")
    with pytest.raises(Exception, match="is not true"):
        table.commit(1, failing_rows(named((1, "b"))), note="failed")
    assert get_parquet_mtimes(tmp_path) == original_mtimes and table.last_batch() == 0
    table.commit(1, named((1, "b")), note="second")
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (1, "b")])
    assert [table.note(0), table.note(1)] == ["first", "second"]


def test_compaction_skips_large_folders_and_supersedes_merged_folders(
    spark, tmp_path, schema, named
):
    def get_batch_ranges(paths):
        return {Path(path).name.removeprefix("batches=") for path in paths}

    table = BatchTable(spark, str(tmp_path), schema, merge_every=2)
    for batch_id in range(7):
        table.commit(batch_id, named((batch_id, "")))
    assert to_multiset(table.read()) == to_multiset(
        (batch_id, "") for batch_id in range(7)
    )
    active_ranges = get_batch_ranges(
        Path(file).parent for file in table.read().inputFiles()
    )
    assert active_ranges == {"0-3", "4-5", "6-6"}
    assert (
        get_batch_ranges(table.superseded_paths())
        == get_batch_ranges(tmp_path.iterdir()) - active_ranges
    )
    assert get_batch_ranges([table.compact()]) == {
        "0-6"
    } and "6-6" not in get_batch_ranges(table.superseded_paths())


def test_failed_compaction_is_ignored_and_retried(spark, tmp_path, schema, named):
    failing_table = BatchTable(
        spark, str(tmp_path), schema, merge_every=2, condense=failing_rows
    )
    with pytest.raises(Exception, match="is not true"):
        for batch_id in range(3):
            failing_table.commit(batch_id, named((batch_id, "")))
    assert failing_table.read().count() == 2 and failing_table.superseded_paths() == []
    table = BatchTable(spark, str(tmp_path), schema, merge_every=2)
    table.commit(2, named((2, "")))
    assert table.read().count() == 3 and len(table.superseded_paths()) == 2


def test_overwrites_only_requested_partitions_even_without_new_rows(spark, tmp_path):
    def make_monthly_df(*rows):
        return inline_table(spark, rows, "month date, id long")

    table = MonthlyTable(spark, str(tmp_path / "t"), make_monthly_df().schema, "month")
    assert table.read().count() == 0
    table.replace_all(make_monthly_df((APRIL, 1), (MAY, 2), (JUNE, 3)))
    april_mtimes = get_parquet_mtimes(tmp_path / "t" / "month=2017-04-01")
    table.replace_months(make_monthly_df((MAY, 20), (APRIL, 10)), [MAY, JUNE])
    assert to_multiset(table.read()) == to_multiset([(APRIL, 1), (MAY, 20)])
    assert get_parquet_mtimes(tmp_path / "t" / "month=2017-04-01") == april_mtimes
    table.replace_all(make_monthly_df((JUNE, 30)))
    assert to_multiset(table.read()) == to_multiset([(JUNE, 30)])
