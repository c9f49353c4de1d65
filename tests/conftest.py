"""Shared Spark session and input dataset fixtures."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from plantlake.session import SMALL_BYTES_SETTING, build_session, configure_session
from tests.deliveries import EdgeCasePlantGenerator, write_delivery

# Executors often run without a locale, so nothing may depend on the default charset.
JAVA_OPTIONS = (
    "-Dfile.encoding=US-ASCII -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)
# On small test datasets, the optimising JIT compiler costs more time than it saves.
JAVA_OPTIONS += " -XX:TieredStopAtLevel=1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local Spark session. Naive timestamps are treated as UTC, matching the tables."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """Session with small-data optimisations disabled, to exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(SMALL_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return configure_session(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic dataset with a few thousand readings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def learning_dir() -> str:
    """Path to a realistic dataset large enough to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCasePlantGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward_tables: dict) -> str:
    """Path to a dataset with nulls, duplicates, ties, boundary times and malformed responses."""
    return write_delivery(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset whose tables are all empty."""
    return write_delivery(tmp_path_factory.mktemp("empty"))
