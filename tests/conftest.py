"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest
from tierlake.plans.lineage import shared_folder
from tierlake.session import configured, create_session
from tierlake.sources.layers import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Retry a failed task once, mimicking task retries on a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    with create_session("tierlake tests", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of realistic sample tables, large enough for model training."""
    data_dir = Path(os.environ.get("TEST_DATA_DIR", ""), "sf0.01")
    if "TEST_DATA_DIR" not in os.environ or not data_dir.is_dir():
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request) -> str:
    """Parametrize a test over the sample, edge-case and empty table directories."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Disable automatic broadcast joins so small tables exercise the large-table code paths."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def scratch(spark, tmp_path):
    """Provide an empty shared directory so a test can inspect the data it materializes."""
    shared_folder(spark)
    # Use a lambda: a mock would retain the session and could not be serialized with a task.
    with patch(
        "tierlake.plans.lineage.shared_folder", lambda _: str(tmp_path / "shared")
    ):
        yield tmp_path / "shared"
