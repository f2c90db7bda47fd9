"""A per-run staging area of named Parquet tables that are readable only once fully written."""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from orderloom.concurrency import run_concurrently
from orderloom.folders import SUCCESS_MARKER, Folder, scratch_root
from orderloom.operators.sizes import decoded_size_expr, cache_decoded_size
from orderloom.sinks.buckets import is_bucketed, read_bucketed, write_bucketed

log = logging.getLogger(__name__)

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# Only Spark reads staged tables, so they can use a codec that older tools don't support.
_COMPRESSION_OPTIONS = {"compression": "zstd"}


class Staging:
    """A run's staging folder, created under ``root`` (the scratch root by default).

    Pass the ``run_id`` of an interrupted run to resume it. A marker file records a hash of the
    original ``settings``; an existing folder is rejected if its marker is missing or doesn't match.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_id: str | None = None,
        settings: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex
        self.folder = Folder(spark, root or scratch_root(spark)) / _to_safe_folder_name(
            self.run_id
        )
        self._mark = self.folder / f"_run-{_hash_settings(settings or {})}"
        self._tables: dict[str, DataFrame] = {}
        self._started: set[str] = set()
        if not self.folder.exists():
            self.folder.file_system.createNewFile(self._mark.hadoop_path)
        elif not self._mark.exists():
            raise ValueError(
                f"{self.folder.path} was not made by a run with settings {settings}"
            )

    def write(
        self, name: str, rows: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage ``rows``, overwriting any table with the same name, and read them back."""
        table_folder = self._stage(name)
        self._withdraw(name)
        self._started.add(name)
        observation = Observation()
        rows = rows.observe(
            observation,
            count("*").alias("rows"),
            decoded_size_expr(rows.schema).alias("bytes"),
        )
        if bucket_by:
            staged = write_bucketed(
                table_folder, rows, bucket_by, **_COMPRESSION_OPTIONS
            )
        else:
            staged = table_folder.write(rows, **_COMPRESSION_OPTIONS)
        self._tables[name] = staged
        # Don't block on the metrics: they arrive in a listener event that a busy cluster may drop.
        if observation._jo.getRowOrEmpty().isDefined():
            row_count = observation.get["rows"]
            cache_decoded_size(staged, observation.get["bytes"])
        else:
            row_count = staged.count()
        log.info(
            "staged %d rows of %d columns in %s",
            row_count,
            len(rows.schema),
            table_folder.path,
        )
        return staged

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Stage several independent tables concurrently."""
        return run_concurrently(
            self.spark, (partial(self.write, *item) for item in tables.items())
        )

    def read(self, name: str) -> DataFrame:
        if not self.is_finished(name):
            raise FileNotFoundError(
                f"{self._stage(name).path} is missing or half-written"
            )
        if name not in self._tables:
            table_folder = self._stage(name)
            self._tables[name] = (
                read_bucketed(table_folder)
                if is_bucketed(table_folder)
                else table_folder.read()
            )
        return self._tables[name]

    def is_bucketed(self, name: str) -> bool:
        """Return whether the table is read as bucketed, with each key's rows co-located."""
        return is_bucketed(self._stage(name))

    def is_finished(self, name: str, *inputs: str) -> bool:
        """Return whether the table and its inputs are fully written, and no input was staged later."""
        finished_at, *input_times = (
            self._stage(table).finished_at() for table in (name, *inputs)
        )
        return finished_at is not None and all(
            ts is not None and ts <= finished_at for ts in input_times
        )

    def clear(self, *earlier_tables: str) -> None:
        """Delete this run's tables, and its folder unless it contains anything else.

        ``earlier_tables`` names tables that the run staged in earlier steps and has not used since.
        """
        for name in {*self._started, *self._tables, *earlier_tables}:
            self._withdraw(name)
            self.folder.file_system.delete(self._stage(name).hadoop_path, True)
        if self.folder.names() == [self._mark.hadoop_path.getName()]:
            self.folder.file_system.delete(self._mark.hadoop_path, False)
            self.folder.file_system.delete(self.folder.hadoop_path, False)

    def _stage(self, name: str) -> Folder:
        return self.folder / _validate_name(name)

    def _withdraw(self, name: str) -> None:
        """Remove the success marker before the data, so a partly deleted table never looks complete."""
        self._tables.pop(name, None)
        self.folder.file_system.delete(
            (self._stage(name) / SUCCESS_MARKER).hadoop_path, False
        )


@contextmanager
def scratch_staging(spark: SparkSession, root: str | None = None) -> Iterator[Staging]:
    """Yield a temporary staging area for intermediate tables, and clear it on exit."""
    staging = Staging(spark, root)
    try:
        yield staging
    finally:
        staging.clear()


def _validate_name(name: str) -> str:
    """Validate the name to prevent path traversal, and return it."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


def _to_safe_folder_name(run_id: str) -> str:
    """Return a unique, safe folder name for any run ID, such as a scheduler timestamp with colons."""
    name = f"run-{run_id}"
    sanitized = "_".join(_SAFE_NAME_PATTERN.findall(name))
    return (
        name if sanitized == name else f"{sanitized}-{_hash_settings({'run': run_id})}"
    )


def _hash_settings(settings: Mapping[str, object]) -> str:
    serialized = json.dumps(dict(settings), sort_keys=True, default=str)
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]
