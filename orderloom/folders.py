"""Parquet directories on any Hadoop file system, and shared scratch storage for a cluster."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache, cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.sizes import coalesce_for_write

SUCCESS_MARKER = "_SUCCESS"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_settings_lock = Lock()
_running_steps: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


class Folder:
    """A directory that Spark writes as one Parquet table, or a parent of such directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, for non-Spark readers and writers."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def finished_at(self) -> int | None:
        """Return the last write's commit time in epoch milliseconds, or None if uncommitted."""
        marker = (self / SUCCESS_MARKER).hadoop_path
        if not self.file_system.exists(marker):
            return None
        return self.file_system.getFileStatus(marker).getModificationTime()

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def write(self, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite the table with ``rows`` using the writer ``options``, then read it back."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options).mode("overwrite").parquet(self.path)
        return self.read(rows.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(
            self.file_system.create((self / name).hadoop_path, True)
        ) as stream:
            stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        with closing(self.file_system.open((self / name).hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class Workspace:
    """Materializes a job's intermediate tables in shared storage so they survive executor loss.

    Tables written by ``store`` are deleted when the ``with`` block exits; those written by ``keep``
    remain to back the job's result. Each write cleans up its shuffle files, so peak local disk usage
    is that of the largest step rather than the sum of all steps. Broadcast joins rely on runtime
    statistics only, because highly duplicated data compresses too well to estimate from file size.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._purpose = prefix
        self._folder = Folder(spark, new_scratch_path(spark, prefix))

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        return self._write(rows, self._folder / uuid.uuid4().hex)

    def keep(self, rows: DataFrame) -> DataFrame:
        return self._write(
            rows, Folder(self.spark, new_scratch_path(self.spark, self._purpose))
        )

    def _write(self, rows: DataFrame, folder: Folder) -> DataFrame:
        with _step_settings(rows.sparkSession):
            return folder.write(coalesce_for_write(rows))


def scratch_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate tables, which all executors must have access to."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch root."""
    return (Folder(spark, scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex}").path


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the workspace's Spark config overrides while any thread in the session writes a step."""
    with _settings_lock:
        if not _running_steps[spark]:
            threshold = spark.conf.get(
                _AQE_BROADCAST_THRESHOLD_CONF, None
            ) or spark.conf.get(_BROADCAST_THRESHOLD_CONF)
            overrides = {
                _SHUFFLE_CLEANUP_CONF: "true",
                _BROADCAST_THRESHOLD_CONF: "-1",
                _AQE_BROADCAST_THRESHOLD_CONF: threshold,
            }
            _original_settings[spark] = {
                name: spark.conf.get(name, None) for name in overrides
            }
            _apply_settings(spark, overrides)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@cache
def _local_scratch_root() -> str:
    """Return a temporary directory for local mode that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="orderloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
