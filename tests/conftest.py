import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martline.session import build_session, configured
from martline.sources.dataset import Dataset
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_SETTINGS

# The tests run thousands of tiny jobs. These settings reduce the per-job startup overhead.
TINY_JOB_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}
JVM_MEMORY_OPTIONS = "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"{JVM_MEMORY_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log"
    )
    session = build_session(
        "martline tests",
        {
            **TINY_JOB_SETTINGS,
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_tables) -> Dataset:
    return Dataset(spark, awkward_tables)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
