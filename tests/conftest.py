"""Shared fixtures for the local Spark session, sample data and large-table code paths."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapeloom.settings import RUN_TIME_ENV_VAR
from tests.helpers import NOW, force_large_table_paths

os.environ[RUN_TIME_ENV_VAR] = NOW.isoformat()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        # Results must be in UTC regardless of session time zone. This zone has a DST transition in the sample data.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with force_large_table_paths(spark):
        yield


@pytest.fixture(params=["as_is", "as_if_large"])
def either_size(request):
    """Run a test against both the default and the large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
