"""Shared Spark session for the tests.

The session names a fresh folder as its shared checkpoint folder, the way a
cluster would name a shared store, and the test tables are located through
TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

from scalework.session import RECOMMENDED_SETTINGS


sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    session = (
        builder.master("local[*]")
        .appName("scalework-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
