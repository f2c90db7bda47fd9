"""Named snapshots shared across an application's sessions as global temp views."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.folders import Folder, new_scratch_path


def store_temp_table(df: DataFrame, name: str) -> None:
    """Materialize ``df`` and register it as ``name``, replacing any previous snapshot.

    A plain view would reflect later changes to its sources, and cached data is lost with its
    executor, so the rows are written to shared scratch storage first.
    """
    spark = df.sparkSession
    snapshot = Folder(spark, new_scratch_path(spark, "temp-table")).write(df)
    snapshot.createOrReplaceGlobalTempView(name)


def read_temp_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}")


def drop_temp_table(spark: SparkSession, name: str) -> bool:
    """Drop the view and return whether it existed. In-flight reads can still finish."""
    return spark.catalog.dropGlobalTempView(name)
