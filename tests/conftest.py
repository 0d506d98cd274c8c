"""Shared Spark session and helpers for the tests.

The test data folder (holding sf0.001, sf0.01 and sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from retailflow.schemas import SOURCE_SCHEMAS
from retailflow.sources.tables import SourceTables

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("retailflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="retailflow-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def tables(spark: SparkSession, rows: dict[str, list[tuple]]) -> SourceTables:
    """SourceTables built from small in-memory rows; unnamed tables are empty."""
    frames = {
        name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SOURCE_SCHEMAS.items()
    }
    return SourceTables.frames(spark, frames)
