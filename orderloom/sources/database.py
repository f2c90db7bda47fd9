"""Database access: Spark JDBC for bulk reads and writes, short transactions for everything else."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from threading import RLock

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from orderloom.sources.dialects import (
    get_dialect,
    quote,
    quote_identifiers,
    quote_table,
)

log = logging.getLogger(__name__)

JDBC_BATCH_SIZE = 10_000

# Backoff in seconds before each retry of a statement that hit a deadlock or lock timeout.
RETRY_DELAYS = (0.1, 0.5, 2, 10)

# SQLSTATE class for transactions rolled back by the database.
_ROLLBACK_SQLSTATE_CLASS = "40"

_catalog_locks: dict[str, RLock] = {}


class Transaction:
    """Runs statements atomically on a single JDBC connection."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str) -> int:
        """Run a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            return statement.executeLargeUpdate(sql)

    def number(self, sql: str) -> int:
        """Run a scalar query and return its integer result."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(sql)
            result.next()
            return result.getLong(1)

    def tables(self, schema: str | None = None, pattern: str = "%") -> list[str]:
        """List the table names in a schema, defaulting to the connection's current schema."""
        schema = schema or self._connection.getSchema()
        names = []
        with closing(
            self._connection.getMetaData().getTables(None, schema, pattern, None)
        ) as rows:
            while rows.next():
                names.append(rows.getString("TABLE_NAME"))
        return names

    def declaration(self, table: str) -> tuple[list[tuple], set[str]]:
        """Return each column's (name, type, precision, scale) and the primary key columns."""
        schema, _, name = table.rpartition(".")
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(
                f"SELECT * FROM {quote_table(table)} WHERE 1 = 0"
            )
            meta = result.getMetaData()
            getters = (
                meta.getColumnName,
                meta.getColumnTypeName,
                meta.getPrecision,
                meta.getScale,
            )
            columns = [
                tuple(getter(i + 1) for getter in getters)
                for i in range(meta.getColumnCount())
            ]
        primary_key = set()
        db_meta = self._connection.getMetaData()
        with closing(
            db_meta.getPrimaryKeys(None, schema or self._connection.getSchema(), name)
        ) as rows:
            while rows.next():
                primary_key.add(rows.getString("COLUMN_NAME"))
        return columns, primary_key

    def has_table(self, table: str) -> bool:
        schema, _, name = table.rpartition(".")
        return name in self.tables(schema, name)


class Database:
    """A JDBC database client that connects lazily, on read or write.

    ``dialect`` is ``postgres``, ``mssql`` or ``derby``. ``properties`` are JDBC properties such as
    ``user`` and ``password``. No single read or write opens more than ``max_connections``.
    """

    def __init__(
        self,
        spark: SparkSession,
        dialect: str,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.dialect = get_dialect(dialect)
        if max_connections < 1:
            raise ValueError(
                f"max_connections must be at least 1, not {max_connections}"
            )
        self.spark = spark
        self.url = url
        self.max_connections = max_connections
        self._properties = dict(properties or {})
        self._catalog_lock = _catalog_locks.setdefault(url, RLock())

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "orderloom") -> Database:
        """Create an in-memory Derby database for testing. Requires a single-process session."""
        system_properties = spark._jvm.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark, "derby", f"jdbc:derby:memory:{name};create=true", max_connections=4
        )

    def query(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Read a query with one partition per predicate, or a single partition if none are given."""
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) q",
            predicates=list(predicates) or None,
            properties=self._options(
                fetchsize=JDBC_BATCH_SIZE, preferTimestampNTZ="true"
            ),
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in parallel. Tasks commit independently, so a retry can insert duplicates."""
        options = self._options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.max_connections
        )
        df.write.jdbc(self.url, quote_table(table), "append", options)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = getattr(jvm, self.dialect.jdbc_class)().connect(
            self.url, properties
        )
        if connection is None:
            raise ValueError(f"the connection URL is not one for {self.dialect.name}")
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def change_catalog(self, sql: str) -> None:
        """Run a DDL statement that creates or drops a table.

        These statements lock the same system tables in different orders and can deadlock. They are
        serialized within this process and retried if the database rolls them back on a conflict.
        """
        for delay in (*RETRY_DELAYS, None):
            try:
                with self._catalog_lock, self.transaction() as transaction:
                    transaction.execute(sql)
                return
            except Py4JJavaError as error:
                if delay is None or not self._was_rolled_back(error.java_exception):
                    raise
                log.warning("the database rolled back %r; trying again", sql)
                time.sleep(delay)

    def drop_table(self, table: str) -> None:
        self.change_catalog(f"DROP TABLE {quote_table(table)}")

    def create_table_sql(
        self,
        table: str,
        columns: Mapping[str, DataType],
        primary_key: Sequence[str] = (),
    ) -> str:
        definitions = [
            f"{quote(name)} {self.dialect.column_type(dtype)}{' NOT NULL' if name in primary_key else ''}"
            for name, dtype in columns.items()
        ]
        if primary_key:
            definitions.append(f"PRIMARY KEY ({quote_identifiers(primary_key)})")
        return f"CREATE TABLE {quote_table(table)} ({', '.join(definitions)})"

    def uploaded_value(self, column: str, dtype: DataType) -> str:
        """Build the SQL expression that casts an uploaded column back to its original type."""
        if isinstance(dtype, TimestampNTZType):
            return self.dialect.text_as_timestamp.format(column)
        return f"CAST({column} AS {self.dialect.column_type(dtype)})"

    def copy_sql(
        self, source: str, target: str, columns: Mapping[str, DataType], distinct: bool
    ) -> str:
        """Build an ``INSERT ... SELECT`` that casts uploaded rows and copies them to ``target``."""
        values = ", ".join(
            self.uploaded_value(quote(name), dtype) for name, dtype in columns.items()
        )
        return (
            f"INSERT INTO {quote_table(target)} ({quote_identifiers(columns)}) "
            f"SELECT {'DISTINCT ' if distinct else ''}{values} FROM {quote_table(source)}"
        )

    @contextmanager
    def scratch_table(
        self, columns: Mapping[str, DataType], primary_key: Sequence[str] = ()
    ) -> Iterator[str]:
        """Create an empty, uniquely named table and drop it on exit, even on error.

        This is a regular table because each task has its own connection and could not see a
        session-scoped temporary table.
        """
        table = f"orderloom_{uuid.uuid4().hex}"
        self.change_catalog(self.create_table_sql(table, columns, primary_key))
        try:
            yield table
        except BaseException:
            try:
                self.drop_table(table)
            except Exception:
                log.exception("could not drop the scratch table %s", table)
            raise
        self.drop_table(table)

    @contextmanager
    def uploaded(self, df: DataFrame) -> Iterator[str]:
        """Upload ``df`` to a scratch table with at-least-once semantics and yield the table name.

        The table has no primary key, so a retried task cannot fail on duplicate rows. Timestamps
        are sent as strings to avoid time zone conversion.
        """
        string_casts = {
            field.name: col(field.name).cast(StringType())
            for field in df.schema
            if isinstance(field.dataType, TimestampNTZType)
        }
        df = df.withColumns(string_casts)
        with self.scratch_table(
            {field.name: field.dataType for field in df.schema}
        ) as table:
            self.append(df, table)
            yield table

    def _was_rolled_back(self, error) -> bool:
        is_sql_exception = is_instance_of(
            self.spark._sc._gateway, error, "java.sql.SQLException"
        )
        return is_sql_exception and (error.getSQLState() or "").startswith(
            _ROLLBACK_SQLSTATE_CLASS
        )

    def _options(self, **options: object) -> dict[str, str]:
        string_options = {name: str(value) for name, value in options.items()}
        return {"driver": self.dialect.jdbc_class, **string_options, **self._properties}
