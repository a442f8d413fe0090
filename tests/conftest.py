"""Shared fixtures: a local Spark session and the test-data folders.

The folder that holds the sf0.001, sf0.01 and sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="viewcraft-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("viewcraft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(data_root(), "sf0.1")
