"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sillon.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "40",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    with build_session("local[*]", spark_conf) as session:
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
