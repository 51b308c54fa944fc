"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from erario.session import build_session
from tests.support import tricky_rows
from tests.support.tables import write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("erario tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest generated dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def tricky_dir(tmp_path_factory) -> str:
    """Return a source directory of hand-written edge cases for every rule."""
    return write_source_tables(tmp_path_factory.mktemp("tricky"), **tricky_rows.TABLES)


@pytest.fixture(scope="session", params=["generated", "tricky", "empty"])
def source_dir(request, tricky_dir, tmp_path_factory) -> str:
    """Parametrize a test over the generated, edge-case and empty source directories."""
    if request.param == "generated":
        return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    if request.param == "tricky":
        return tricky_dir
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def split_small_skew(configure):
    """Disable auto-broadcast and lower AQE skew thresholds so small joins are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
