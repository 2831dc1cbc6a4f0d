"""Shared pytest fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_tables
from wellwatch.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local SparkSession with a half-hour UTC offset, to catch results that depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Root directory of the test datasets, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_folder: Path) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def recorded_tables(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)
