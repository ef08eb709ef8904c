"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder that holds the sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldcast.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

# A small young generation keeps the JVM from allocating memory that the many tiny jobs never need.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("foldcast-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample tables at the smallest scale factor."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables large enough to train models and populate vocabularies."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest tables, with nulls, NaNs, skewed keys, duplicates and edge-case text added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty copies of all tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_automatic_tuning(spark: SparkSession) -> Iterator[None]:
    """Disable auto broadcast joins and AQE partition coalescing, which would not apply at scale."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
