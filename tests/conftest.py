"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("peerscreen-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return path
