"""The daily refresh as four steps for a scheduler to run in sequence, with a persistent run log."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.concurrency import run_concurrently
from orderloom.folders import Folder
from orderloom.functions.dates import TimestampLike
from orderloom.operators.cascade import Entity, extract_related
from orderloom.operators.constraints import ValidationResult
from orderloom.operators.keyed import distinct_keys
from orderloom.plans.dataset import stage_dataset
from orderloom.plans.extracts import Stage, open_staging, get_refresh_entities
from orderloom.plans.tables import DEFAULT_CUTOFF, Sources, open_sources
from orderloom.sinks.destination import Destination
from orderloom.sinks.parquet_table import LoadFolders
from orderloom.sinks.staging import Staging
from orderloom.sources.inline import empty_table, inline_table

_EXTRACT_STAGES = [stage for stage in Stage if stage != Stage.DATASET]
_RUN_LOG_SCHEMA = "run_id string, step string, stage string, keys_sent bigint, row_count bigint, column_count int"


class RunLog:
    """A log of what each step of each run wrote. Rerunning a step overwrites its entries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(_RUN_LOG_SCHEMA)

    def record(self, run_id: str, step: str, entries: list[tuple]) -> None:
        df = inline_table(
            self.spark, [(run_id, step, *entry) for entry in entries], _RUN_LOG_SCHEMA
        )
        self.of_step(run_id, step).replace(df.coalesce(1))

    def of_step(self, run_id: str, step: str) -> LoadFolders:
        return self._entries(f"{step}-{quote(run_id, safe='')}")

    def read(self) -> DataFrame:
        paths = [self._entries(name).current_path() for name in self._folder.names()]
        if not any(paths):
            return empty_table(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*filter(None, paths))

    def _entries(self, name: str) -> LoadFolders:
        return LoadFolders(self.spark, (self._folder / name).path, self._schema)


@dataclass(frozen=True)
class RefreshSteps:
    """The steps of a single refresh run.

    Steps share only these settings and persisted data, so each can run in a separate process.
    A step fails fast if a stage it depends on is incomplete.
    """

    log: RunLog
    run_id: str
    cutoff: TimestampLike | None = DEFAULT_CUTOFF
    staging_root: str | None = None

    def extract(self, sources: Sources) -> None:
        """Stage any extracts still missing from this run. No later step reads the sources."""
        tables = open_sources(self.log.spark, sources)
        entities = get_refresh_entities(tables, self.cutoff)
        staged = extract_related(entities, self._staging(), reuse_finished=True)

        def build_log_entry(entity: Entity) -> tuple:
            key_count = (
                distinct_keys(staged[entity.parent], entity.key).count()
                if entity.key
                else None
            )
            return str(entity.name), key_count, *_get_shape(staged[entity.name])

        entries = run_concurrently(
            tables.spark, (partial(build_log_entry, entity) for entity in entities)
        )
        self.log.record(self.run_id, "extract", entries)

    def build(self) -> None:
        dataset = stage_dataset(self._staging(*_EXTRACT_STAGES))
        self.log.record(
            self.run_id, "build", [(str(Stage.DATASET), None, *_get_shape(dataset))]
        )

    def load(self, destination: Destination) -> ValidationResult:
        """Validate the staged dataset and overwrite the destination, or log a null row count if rejected."""
        staging = self._staging(Stage.DATASET)
        if not staging.is_finished(Stage.DATASET, *_EXTRACT_STAGES):
            raise FileNotFoundError(
                f"run {self.run_id} has extracts that are newer than its build"
            )
        validation = destination.load(staging.read(Stage.DATASET))
        loaded_count = validation.row_count if validation.passed else None
        entry = ("Destination", None, loaded_count, len(destination.spec.columns))
        self.log.record(self.run_id, "load", [entry])
        return validation

    def clear(self) -> None:
        """Delete the run's staging data, provided that the log shows a successful load."""
        if (
            self.log.of_step(self.run_id, "load")
            .read()
            .where("row_count IS NOT NULL")
            .isEmpty()
        ):
            raise ValueError(
                f"run {self.run_id} has not been loaded, so its staging stays"
            )
        self._staging().clear(*Stage)

    def _staging(self, *required_stages: str) -> Staging:
        staging = open_staging(
            self.log.spark, self.cutoff, self.staging_root, self.run_id
        )
        if missing := [
            stage for stage in required_stages if not staging.is_finished(stage)
        ]:
            raise FileNotFoundError(
                f"run {self.run_id} has not finished {', '.join(missing)}"
            )
        return staging


def _get_shape(df: DataFrame) -> tuple[int, int]:
    return df.count(), len(df.columns)
