"""Shared Spark session and helpers for the test suite.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martkit-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("martkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="martkit-run-")


def rows(df, order=None):
    """Collect as a sorted list of tuples (NULLs first) for order-free comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))
