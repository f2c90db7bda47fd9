"""File stream reader and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.folders import Folder
from orderloom.plans.tables import SCHEMAS


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under a single ``path``.

    Restarting on the same path resumes from the checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if omitted."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self._writer(*streams).trigger(**trigger)
        return writer.option("checkpointLocation", self._path("checkpoint")).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that loads the input streams into the output table."""

    def _path(self, name: str) -> str:
        return (self._folder / name).path
