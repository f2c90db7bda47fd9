"""Shared input preparation and deduplication for operators that key documents by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from orderloom.session import ship_package

# Spark's default batch sizes assume short rows. Batches of full documents would take hundreds of MB.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors and apply any batch settings that are not already set."""
    ship_package(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content_col`` for each id.

    Ties are broken by the remaining columns, so the result is independent of row order. If there
    are no duplicates, only the ids are shuffled.
    """
    df = df.where(col(id_col).isNotNull())
    if not df.groupBy(id_col).count().where("count > 1").count():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(col(content_col), to_json(row_struct)))
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Configure the session and select ``doc_id`` and ``text``, replacing null text with ``""``."""
    configure_session(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def select_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts``, drop null ids and keep the maximum ``text`` for each ``doc_id``."""
    return deduplicate_by_id(select_texts(docs))
