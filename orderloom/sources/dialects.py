"""SQL dialect definitions for the supported databases."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

SliceValue = int | Decimal | date | datetime

# SQL type names shared by all supported databases.
_COMMON_TYPES = {
    ByteType(): "SMALLINT",
    ShortType(): "SMALLINT",
    IntegerType(): "INTEGER",
    LongType(): "BIGINT",
    FloatType(): "REAL",
    DoubleType(): "DOUBLE PRECISION",
    DateType(): "DATE",
}


@dataclass(frozen=True)
class Dialect:
    """SQL syntax and type mappings for one database. Fields with braces are format strings."""

    name: str
    jdbc_class: str
    random: str
    count_rows: str
    timestamp_as_text: str
    text_as_timestamp: str
    empty_table: tuple[str, ...]
    timestamp_type: str
    boolean_type: str
    sized_text_type: str
    long_text_type: str
    comparable_text_type: str
    counts_code_points: bool
    max_precision: int

    def column_type(self, dtype: DataType) -> str:
        """Return the SQL column type that stores the Spark type without loss."""
        if isinstance(dtype, (CharType, VarcharType)):
            if not self.counts_code_points:
                # A code point can take two UTF-16 units. Spark handles length checks and padding.
                return self.sized_text_type.format(2 * dtype.length)
            if isinstance(dtype, CharType):
                return f"CHAR({dtype.length})"
            return self.sized_text_type.format(dtype.length)
        if isinstance(dtype, StringType):
            return self.long_text_type
        if isinstance(dtype, DecimalType):
            return f"NUMERIC({min(dtype.precision, self.max_precision)}, {dtype.scale})"
        if isinstance(dtype, TimestampNTZType):
            return self.timestamp_type
        if isinstance(dtype, BooleanType):
            return self.boolean_type
        if dtype not in _COMMON_TYPES:
            raise ValueError(
                f"{dtype.simpleString()} columns cannot be stored in {self.name}"
            )
        return _COMMON_TYPES[dtype]

    def literal(self, value: SliceValue) -> str:
        if isinstance(value, datetime):
            return f"CAST('{value.isoformat(' ')}' AS {self.timestamp_type})"
        if isinstance(value, date):
            return f"CAST('{value.isoformat()}' AS DATE)"
        return format(Decimal(value), "f")


POSTGRES = Dialect(
    name="postgres",
    jdbc_class="org.postgresql.Driver",
    random="RANDOM()",
    count_rows="COUNT(*)",
    timestamp_as_text="CAST({} AS VARCHAR(32))",
    text_as_timestamp="CAST({} AS TIMESTAMP)",
    empty_table=("LOCK TABLE {} IN EXCLUSIVE MODE", "DELETE FROM {}"),
    timestamp_type="TIMESTAMP",
    boolean_type="BOOLEAN",
    sized_text_type="VARCHAR({})",
    long_text_type="TEXT",
    comparable_text_type="TEXT",
    counts_code_points=True,
    max_precision=38,
)

SQL_SERVER = Dialect(
    name="mssql",
    jdbc_class="com.microsoft.sqlserver.jdbc.SQLServerDriver",
    random="RAND(CHECKSUM(NEWID()))",
    count_rows="COUNT_BIG(*)",
    timestamp_as_text="CONVERT(VARCHAR(32), {}, 121)",
    text_as_timestamp="CAST({} AS DATETIME2(6))",
    empty_table=("DELETE FROM {} WITH (TABLOCKX)",),
    timestamp_type="DATETIME2(6)",
    boolean_type="BIT",
    sized_text_type="NVARCHAR({})",
    long_text_type="NVARCHAR(MAX)",
    comparable_text_type="NVARCHAR(MAX)",
    counts_code_points=False,
    max_precision=38,
)

DERBY = Dialect(
    name="derby",
    jdbc_class="org.apache.derby.iapi.jdbc.AutoloadedDriver",
    random="RANDOM()",
    count_rows="COUNT(*)",
    # Derby casts full timestamps via the system time zone, which can shift times in a DST gap.
    timestamp_as_text=(
        "CAST(CAST({0} AS DATE) AS CHAR(10)) || ' ' || CAST(CAST({0} AS TIME) AS CHAR(8)) "
        "|| SUBSTR(CAST({0} AS VARCHAR(32)), 20)"
    ),
    text_as_timestamp="TIMESTAMP(CAST({} AS VARCHAR(32)))",
    empty_table=("LOCK TABLE {} IN EXCLUSIVE MODE", "DELETE FROM {}"),
    timestamp_type="TIMESTAMP",
    boolean_type="BOOLEAN",
    sized_text_type="VARCHAR({})",
    long_text_type="CLOB",
    comparable_text_type="VARCHAR(32672)",
    counts_code_points=False,
    max_precision=31,
)

DIALECTS = {dialect.name: dialect for dialect in (POSTGRES, SQL_SERVER, DERBY)}


def get_dialect(name: str) -> Dialect:
    if name not in DIALECTS:
        raise ValueError(
            f"unsupported dialect {name!r}; use one of {', '.join(DIALECTS)}"
        )
    return DIALECTS[name]


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, preserving its case."""
    return '"' + name.replace('"', '""') + '"'


def quote_table(name: str) -> str:
    """Quote a table name, which may be qualified as ``schema.table``."""
    return ".".join(map(quote, name.split(".")))


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quote, names))
