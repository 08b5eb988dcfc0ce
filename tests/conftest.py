"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from termbook.session import build_session, local_config
from tests.messy import generate_messy_tables
from tests.support import write_tables

# Limit the number of examples, since each is a full batch of rows and runs a Spark query.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "termbook-tests",
        {
            **local_config(),
            # Much of the generated code runs only once, so the optimizing JIT just adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"
            f" -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # DST skips midnight in this zone, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with many data quality issues and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())
