import os
import uuid
from pathlib import Path

import pytest

from orderloom.plans.tables import OrderSources
from orderloom.session import build_session
from orderloom.sources.database import Database
from tests import made_up
from tests.support import sql_settings, write_tables

# The JVM's optimizing compiler is not worth its overhead for thousands of tiny queries.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. The JVM and session time zones differ to expose time zone bugs."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=Asia/Tokyo {FAST_STARTUP_JVM_OPTIONS}",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast so small tables are sampled, salted and shuffled like large ones."""
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


class SourceFolders(dict):
    """Maps dataset names to source directories. Only generated datasets need ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        scale_factor = {"generated": "sf0.001", "larger": "sf0.01"}[name]
        return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> SourceFolders:
    datasets = {
        "shop": made_up.make_shop_tables(),
        "troubled": made_up.make_dirty_shop_tables(),
        "awkward": made_up.make_edge_case_tables(seed=1),
        "lopsided": made_up.make_edge_case_tables(seed=2, hot_share=1 / 3),
        "loadable": made_up.make_loadable(
            made_up.make_edge_case_tables(seed=3, hot_share=1 / 3)
        ),
        "empty": {},
    }
    return SourceFolders(
        {
            name: write_tables(tmp_path_factory.mktemp(name), tables)
            for name, tables in datasets.items()
        }
    )


@pytest.fixture
def shop(spark, folders) -> OrderSources:
    return OrderSources.from_folder(spark, folders["shop"])


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark, f"test{uuid.uuid4().hex}")
