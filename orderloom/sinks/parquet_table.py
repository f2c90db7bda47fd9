"""Parquet tables with atomic full overwrites, so readers never see a partial write."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.folders import Folder
from orderloom.operators.constraints import TableSpec
from orderloom.sinks.destination import Destination
from orderloom.sources.inline import empty_table

_LOAD_FOLDER_PATTERN = re.compile(r"load-(\d{8})-[0-9a-f]{8}")


class LoadFolders:
    """A versioned table with one numbered folder per load; the latest completed load is current.

    Overwriting in place would empty the table before the new rows exist. Separate folders hide
    failed loads, isolate concurrent loads, and preserve the files that active readers are using.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._own_loads: set[str] = set()

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, and read them back."""
        loads = self._loads()
        version = int(_LOAD_FOLDER_PATTERN.fullmatch(loads[-1])[1]) + 1 if loads else 1
        load_folder = self._folder / f"load-{version:08d}-{uuid.uuid4().hex[:8]}"
        try:
            return load_folder.write(df.select(*self._schema.names))
        finally:
            self._own_loads.add(load_folder.path)

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return empty_table(self._folder.spark, self._schema)
        return Folder(self._folder.spark, path).read(self._schema)

    def current_path(self) -> str | None:
        """Return the path of the current load, a plain Parquet folder that other tools can read."""
        loads = (self._folder / name for name in reversed(self._loads()))
        return next((load.path for load in loads if load.is_finished()), None)

    def superseded_paths(self) -> list[str]:
        """Return earlier loads, which a retention policy may delete once their readers are done."""
        current = self.current_path()
        paths = [(self._folder / name).path for name in self._loads()]
        return paths[: paths.index(current)] if current else []

    def expire(self) -> list[str]:
        """Delete the superseded loads written by this instance, and return their paths.

        The current load, any load in progress, and anything this run didn't write are retained.
        Loads from earlier runs are left to a retention policy; see ``superseded_paths``.
        """
        expired = [path for path in self.superseded_paths() if path in self._own_loads]
        for path in expired:
            self._folder.file_system.delete(
                Folder(self._folder.spark, path).hadoop_path, True
            )
        return expired

    def _loads(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _LOAD_FOLDER_PATTERN.fullmatch(name)
        ]


class ParquetTable(Destination):
    """A destination stored as Parquet on a file system.

    If ``view`` is set, that catalog view is updated to point to each completed load, so SQL
    users don't need to know the folder layout.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, view: str | None = None
    ):
        super().__init__(str(path), spec)
        self.loads = LoadFolders(spark, path, spec.schema)
        self._view = view

    def replace(self, df: DataFrame, row_count: int | None = None) -> None:
        self.loads.replace(df)
        if self._view is not None:
            escaped_path = self.loads.current_path().replace("`", "``")
            statement = f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS FROM parquet.`{escaped_path}`"
            df.sparkSession.sql(statement, args={"view": self._view})

    def read(self) -> DataFrame:
        return self.loads.read()
