"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = ("flight_records", "feed_records", "feed_pages", "flight_stream", "airlines", "airports")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("aerolake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="aerolake-test-")


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)
