"""Shared pytest fixtures, including the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugelake.session import build_session
from gaugelake.sources.lake import Lake
from gaugelake.streaming.runner import AVAILABLE_NOW, StreamRun
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.builders import TopicFeed

# The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone far from UTC, to catch results that depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    }
    session = build_session("gaugelake tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Path to the smallest export of realistic tables."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Path to an export with enough sources and history for models and estimates."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> TopicFeed:
    return TopicFeed(spark, tmp_path / "topic")


@pytest.fixture
def run(tmp_path: Path) -> StreamRun:
    """A stream config that processes the backlog and stops; reusing it restarts from its checkpoint."""
    return StreamRun(str(tmp_path / "checkpoints"), AVAILABLE_NOW)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the export {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
