"""Bucketed Parquet folders that let readers avoid a shuffle.

Spark stores bucketing metadata only in its catalog. A temporary external table is therefore
registered while a folder is written or opened, and the bucket spec is saved in the folder itself.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.folders import Folder
from orderloom.operators.sizes import get_shuffle_partitions, estimate_partition_count
from orderloom.sources.inline import empty_table

_BUCKET_METADATA_FILE = "_buckets.json"


def is_bucketing_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.sources.bucketing.enabled") == "true"


def is_bucketed(folder: Folder) -> bool:
    return (
        is_bucketing_enabled(folder.spark) and (folder / _BUCKET_METADATA_FILE).exists()
    )


def write_bucketed(
    folder: Folder, rows: DataFrame, key: Sequence[str], **options: str
) -> DataFrame:
    """Write one bucket file per shuffle partition. Rows just joined on the key are not reshuffled."""
    num_buckets = estimate_partition_count(rows) or get_shuffle_partitions(rows)
    writer = (
        rows.repartition(num_buckets, *key)
        .write.bucketBy(num_buckets, *key)
        .mode("overwrite")
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    with _temporary_table(folder.spark) as table:
        writer.saveAsTable(
            table, "parquet", path=_get_absolute_location(folder), **options
        )
    if not any(name.endswith(".parquet") for name in folder.names()):
        # Empty buckets produce no files, so write an empty table to preserve the schema.
        return folder.write(empty_table(folder.spark, rows.schema))
    folder.write_text(
        _BUCKET_METADATA_FILE, json.dumps({"count": num_buckets, "key": list(key)})
    )
    return read_bucketed(folder)


def read_bucketed(folder: Folder) -> DataFrame:
    bucket_spec = json.loads(folder.read_text(_BUCKET_METADATA_FILE))
    with _temporary_table(folder.spark) as table:
        folder.spark.sql(
            f"CREATE TABLE {table} ({folder.read().schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(bucket_spec['key'])}) INTO {bucket_spec['count']} BUCKETS "
            f"LOCATION {json.dumps(_get_absolute_location(folder))}"
        )
        return folder.spark.table(table)


def _get_absolute_location(folder: Folder) -> str:
    """Return the fully qualified path, as the catalog resolves relative paths against its warehouse."""
    return folder.file_system.makeQualified(folder.hadoop_path).toString()


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"orderloom_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
