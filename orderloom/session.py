"""Spark session setup for this library's jobs."""

import io
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from orderloom.folders import Folder, new_scratch_path

# Reduce per-query overhead, since the jobs run many short, similar queries.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Values set at submit time take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str = "orderloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The jobs return the same results on any other session."""
    settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    submit_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in settings and not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this library to the executors so Python tasks can import it without an install."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / name).uri)
    _contexts_with_package.add(spark.sparkContext)
