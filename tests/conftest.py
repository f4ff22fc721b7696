"""Shared fixtures: the Spark session and the source data directories."""

import pytest

from hazemill.session import CHECKPOINT_SETTING, build_session
from hazemill.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables, write_source
from tests.compare import get_dataset_path

# The tests run thousands of tiny queries, so planning and compilation dominate the run time.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose results that depend on the session time zone."""
    session = build_session(
        "local[4]",
        {
            **FAST_STARTUP_SETTINGS,
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return get_dataset_path("sf0.01")
