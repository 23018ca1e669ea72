"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tellerstar.operators import joins, ordered
from tellerstar.session import build_session, set_defaults
from tellerstar.sources.warehouse import Warehouse
from tests import parallel
from tests.support import setting

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def pytest_configure(config: pytest.Config) -> None:
    config.pluginmanager.register(parallel)


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.ui.retainedExecutions": "5",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def full_samples():
    """Sample every row for skew detection, since a 1% sample of a tiny table would reveal no skew."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        patch.setattr(ordered, "SAMPLE_FRACTION", 1.0)
        yield


@pytest.fixture
def as_if_large(spark, full_samples):
    """Force the large-data code paths: disable broadcast joins, salt hot keys and split groups."""
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-data and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse in a directory whose name needs URI escaping."""
    return Warehouse(spark, str(tmp_path / "ware house"))
