"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="classkit-tests-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("classkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_folder(request) -> str:
    """The regular sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="classkit-", dir="/tmp")
