"""Tests for database sources and destinations, run against the embedded database."""

import sqlite3
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, VarcharType

from orderloom.concurrency import run_concurrently
from orderloom.functions.dates import timestamp_literal
from orderloom.operators.constraints import TableSpec
from orderloom.plans.dataset import DESTINATION_SPEC
from orderloom.sources.database import Database, Transaction
from orderloom.sources.database_source import DatabaseSource
from orderloom.sources.dialects import DERBY
from orderloom.sources.inline import inline_table
from orderloom.sources.slices import choose_boundaries, slice_predicates
from tests.made_up import EDGE_CASE_TEXTS
from tests.support import to_multiset, largest_partition_share, get_executed_plan

SPEC = TableSpec({"id": LongType(), "name": VarcharType(3)}, ("id",))


def store(database, table, df, **options):
    columns = {field.name: field.dataType for field in df.schema}
    with database.uploaded(df) as staging_table, database.transaction() as transaction:
        transaction.execute(database.create_table_sql(table, columns))
        transaction.execute(
            database.copy_sql(staging_table, table, columns, distinct=False)
        )
    return DatabaseSource.table(database, table, **options)


def list_tables(database):
    with database.transaction() as transaction:
        return sorted(transaction.tables())


def make_names_df(spark, *rows):
    return inline_table(spark, rows, "id long, name string")


def test_rejects_unsupported_dialect_before_connecting(spark):
    with pytest.raises(ValueError, match="unsupported dialect 'sybase'"):
        Database(spark, "sybase", "jdbc:nowhere")


@pytest.mark.parametrize(
    "dialect, fragments",
    [
        (
            "postgres",
            ['"shipcountry" VARCHAR(15)', '"shipperphone" CHAR(24)', "NUMERIC(38, 0)"],
        ),
        (
            "mssql",
            [
                '"shipcountry" NVARCHAR(30)',
                '"shipperphone" NVARCHAR(48)',
                "NUMERIC(38, 0)",
            ],
        ),
    ],
)
def test_destination_ddl_includes_column_types_and_primary_key(
    spark, dialect, fragments
):
    sql = Database(spark, dialect, "").create_table_sql(
        "a.B", DESTINATION_SPEC.columns, DESTINATION_SPEC.key
    )
    assert sql.startswith(
        'CREATE TABLE "a"."B" ("orderid" BIGINT NOT NULL, "orderdate" DATE,'
    )
    assert all(fragment in sql for fragment in [*fragments, 'PRIMARY KEY ("orderid")'])


PAIRS = st.lists(st.tuples(*[st.none() | st.integers(-3, 3)] * 2), max_size=25)


@settings(deadline=None, database=None)
@given(sample=PAIRS, rows=PAIRS, slices=st.integers(1, 9), width=st.integers(1, 2))
def test_each_row_matches_exactly_one_partition_predicate(sample, rows, slices, width):
    boundaries = choose_boundaries((pair[:width] for pair in sample), slices)
    predicates = slice_predicates(["a", "b"][:width], boundaries, DERBY)
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE t (a, b)")
        connection.executemany("INSERT INTO t VALUES (?, ?)", rows)
        actual = [
            row
            for p in predicates
            for row in connection.execute(f"SELECT * FROM t WHERE {p}")
        ]
    assert len(predicates) <= slices and to_multiset(actual) == to_multiset(rows)


@pytest.mark.parametrize("slice_by", [[], ["id"], ["at"], ["day", "price"]])
def test_round_trip_preserves_values_and_types(spark, database, slice_by):
    dst_gap_ts = datetime(2017, 3, 12, 2, 30, 0, 123456)
    early_date = date(1900, 1, 1)
    rows = [
        (2**63 - 1 - n, text, dst_gap_ts.replace(second=n), early_date, Decimal(n) / 8)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 10_000])
    ] + [
        (None, None, None, None, None),
        (-(2**63), "", datetime(2016, 5, 1), None, None),
    ]
    schema = "id long, text string, at timestamp_ntz, day date, price decimal(19,4)"
    input_df = inline_table(spark, rows, schema)
    result_df = store(
        database, "Odd Name", input_df, slice_by=slice_by, slices=9
    ).read()
    assert result_df.dtypes == input_df.dtypes and to_multiset(
        result_df
    ) == to_multiset(rows)
    assert result_df.rdd.getNumPartitions() <= database.max_connections


def test_second_partition_column_splits_skewed_key(spark, database):
    df = spark.range(4000).selectExpr(
        "id", "if(id % 4 > 0, 5, id * 1000000000) AS customer"
    )
    source = store(database, "T", df, slice_by=["customer", "id"], slices=4)
    assert largest_partition_share(source.read()) < 0.4


def test_rejects_string_partition_column(spark, database):
    with pytest.raises(ValueError, match="'name'"):
        store(database, "T", make_names_df(spark, (1, "a")), slice_by=["name"]).read()


def test_pushes_down_query_and_filter(spark, database):
    timestamps = [
        [datetime(2016, 4, 30, 23, 59, 59, 999999)],
        [datetime(2016, 5, 1)],
        [None],
    ]
    store(database, "T", inline_table(spark, timestamps, "at timestamp_ntz"))
    source = DatabaseSource(database, 'SELECT "at", YEAR("at") AS "year" FROM "T";\n')
    recent_df = source.where(col("at") >= timestamp_literal("20160501")).read()
    assert "*GreaterThanOrEqual(at" in get_executed_plan(recent_df)
    assert to_multiset(recent_df) == to_multiset([(datetime(2016, 5, 1), 2016)])


def test_pushes_down_semi_join(spark, database):
    source = store(
        database, "T", make_names_df(spark, (1, "a"), (1, "a"), (2, "b"), (None, "c"))
    )
    with source.matching(
        make_names_df(spark, (1, ""), (1, ""), (9, ""), (None, "")), ["id"]
    ) as matched_df:
        assert "Join" not in get_executed_plan(matched_df)
        assert to_multiset(matched_df) == to_multiset([(1, "a"), (1, "a")])
    with source.matching(make_names_df(spark), ["id"]) as matched_df:
        assert matched_df.count() == 0
    assert list_tables(database) == ["T"]


def test_string_keys_match_exactly_at_any_length(spark, database):
    texts = ["a", "a ", "A", "", "x" * 900 + "1", "x" * 900 + "2"]
    source = store(
        database, "T", make_names_df(spark, *((1, text) for text in texts), (2, "a"))
    )
    expected = [(1, "a"), (1, ""), (1, texts[-1])]
    with source.matching(
        make_names_df(spark, *expected, (2, "a ")), ["id", "name"]
    ) as matched_df:
        assert to_multiset(matched_df) == to_multiset(expected)


def test_overlapping_extracts_use_separate_key_tables_and_drop_them_on_failure(
    spark, database
):
    source = store(database, "T", make_names_df(spark, (1, "a"), (2, "b")))
    with pytest.raises(ZeroDivisionError):
        with source.matching(make_names_df(spark, (1, "")), ["id"]) as first_df:
            with source.matching(make_names_df(spark, (2, "")), ["id"]) as second_df:
                assert (first_df.first().name, second_df.first().name) == ("a", "b")
                raise ZeroDivisionError
    assert list_tables(database) == ["T"]


def test_supports_concurrent_extracts(spark, database):
    source = store(database, "T", spark.range(100))

    def extract(size):
        with source.matching(spark.range(size), ["id"]) as matched_df:
            return matched_df.count()

    assert run_concurrently(
        spark, (partial(extract, size) for size in range(8))
    ) == list(range(8))
    assert list_tables(database) == ["T"]


@pytest.fixture
def failing_drops(spark, monkeypatch):
    """Return a list of SQLSTATE codes to inject; each code added makes one DROP attempt fail."""
    sql_states = []
    original_execute = Transaction.execute

    def execute_or_fail(transaction, sql):
        if sql.startswith("DROP") and sql_states:
            raise Py4JJavaError(
                "made up", spark._jvm.java.sql.SQLException("made up", sql_states.pop())
            )
        return original_execute(transaction, sql)

    monkeypatch.setattr(Transaction, "execute", execute_or_fail)
    return sql_states


def test_retries_drop_after_deadlock(database, failing_drops):
    with database.scratch_table(SPEC.columns):
        failing_drops.append("40001")
    assert list_tables(database) == failing_drops == []


def test_failed_drop_does_not_mask_original_error(database, failing_drops, caplog):
    failing_drops.append("08006")
    with pytest.raises(ZeroDivisionError), database.scratch_table(
        SPEC.columns
    ) as table:
        raise ZeroDivisionError
    assert f"could not drop the scratch table {table}" in caplog.text


def test_partitions_stay_balanced_with_highly_selective_filter(spark, database):
    source = store(database, "T", spark.range(60_000), slice_by=["id"], slices=4)
    assert (
        largest_partition_share(source.where(col("id").between(500, 559)).read())
        == 0.25
    )


def test_keys_with_long_common_prefix_are_filtered_in_database(
    spark, database, monkeypatch
):
    monkeypatch.setattr(
        "orderloom.sources.database_source.balanced_join", lambda df, *_: df
    )
    rows = [(1, "x" * 900 + suffix) for suffix in "12"]
    with store(database, "T", make_names_df(spark, *rows)).matching(
        make_names_df(spark, rows[0]), ["name"]
    ) as fetched_df:
        assert to_multiset(fetched_df) == to_multiset(rows[:1])


def test_preserves_timestamps_in_jvm_time_zone_dst_gap(spark, database):
    tz_class = spark._jvm.java.util.TimeZone
    original_tz = tz_class.getDefault()
    timestamps = [[datetime(2017, 3, 12, hour, 30, 0, 120)] for hour in (1, 2, 3)]
    tz_class.setDefault(tz_class.getTimeZone("America/New_York"))
    try:
        source = store(
            database,
            "T",
            inline_table(spark, timestamps, "at timestamp_ntz"),
            slice_by=["at"],
        )
        assert to_multiset(source.read()) == to_multiset(timestamps)
    finally:
        tz_class.setDefault(original_tz)
