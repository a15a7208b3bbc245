"""Shared fixtures for the Spark session and landing directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_landing import write_empty_landing, write_edge_case_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving time. Results must not depend on the zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the parent of the sample landing directories `sf0.001`, `sf0.01` and `sf0.1`."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_landing(tables: str) -> str:
    return f"{tables}/sf0.01"


@pytest.fixture(scope="session")
def odd_landing(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_landing(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_landing(tmp_path_factory.mktemp("empty"))
