"""Shared fixtures: one local Spark session and DuckDB views over the landed test tables.

The folder holding the scale directories comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest
from duck_tables import data_root
from pyspark.sql import SparkSession

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = (SparkSession.builder.master("local[4]")
               .appName("tidewater-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", str(shared))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small_base():
    return os.path.join(data_root(), "sf0.001")
