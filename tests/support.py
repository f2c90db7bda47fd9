"""Helpers for writing source tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.plans.tables import ALL_SCHEMAS
from orderloom.sinks.staging import Staging

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(ALL_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all source tables and change logs; any missing from ``tables`` are written empty."""
    for table in ALL_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(folder: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    duckdb_dtypes = [
        (name, dtype.lower()) for name, dtype, *_ in run_sql(folder, f"DESCRIBE {sql}")
    ]
    expected_dtypes = [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    actual = to_multiset(df)
    expected = to_multiset(run_sql(folder, sql))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"extra rows {extra[:3]}, missing rows {missing[:3]}"


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_scans(rows: DataFrame) -> Counter:
    """Count the scans in the DataFrame's optimized plan, by file or directory name."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    counts = Counter()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            paths = leaf.relation().location().rootPaths()
            counts.update(paths.apply(i).getName() for i in range(paths.size()))
    return counts


def record_staging_scans(monkeypatch) -> dict[str, Counter]:
    """Patch ``Staging.write`` to record ``count_scans`` for the latest write of each table."""
    scans, original_write = {}, Staging.write

    def record_and_write(staging, name, rows, *args):
        scans[name] = count_scans(rows)
        return original_write(staging, name, rows, *args)

    monkeypatch.setattr(Staging, "write", record_and_write)
    return scans


def largest_partition_share(rows: DataFrame) -> float:
    tagged_rows = rows.select(
        spark_partition_id().alias("task"), F.hash(*rows.columns)
    ).collect()
    return max(Counter(row.task for row in tagged_rows).values()) / len(tagged_rows)


def failing_rows(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose Spark tasks fail when it is evaluated."""
    return rows.repartition(2).where(assert_true(spark_partition_id() < 0).isNull())


def get_parquet_mtimes(folder: Path) -> dict[str, int]:
    """Map each Parquet file's relative path to its modification time in nanoseconds."""
    return {
        str(p.relative_to(folder)): p.stat().st_mtime_ns
        for p in folder.rglob("*.parquet")
    }
