"""Shared fixtures: a Spark session and the standard tables with edge-case rows added."""

import os
from pathlib import Path

import pytest

from riskloom.session import open_session
from tests import awkward_tables, support


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables."
        )


@pytest.fixture(scope="session")
def spark():
    session = open_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            # Results must be in UTC regardless of the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    awkward_tables.write(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return support.connect(data_dir)
