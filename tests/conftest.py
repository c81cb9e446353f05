"""Shared fixtures: one local Spark session and the table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("longstat-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="warehouse-", dir="/tmp"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
