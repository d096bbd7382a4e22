import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_snapshot
from vanelog.session import build_session
from vanelog.sources.mirror import Mirror
from vanelog.sources.table import TimeTable

# Test jobs are too short to benefit from the optimizing JIT, and Hadoop spawns a process for each local file it creates.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with DST to expose time zone dependencies. Failed tasks are retried once."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_export_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample snapshot {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_export() -> str:
    return _sample_export_path("sf0.001")


@pytest.fixture(scope="session")
def medium_export() -> str:
    return _sample_export_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> TimeTable:
    return TimeTable(spark, str(tmp_path / "table"))


@pytest.fixture
def mirror(spark: SparkSession, tmp_path: Path) -> Mirror:
    return Mirror(spark, str(tmp_path / "landing"))
