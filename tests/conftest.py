"""Shared Spark session and input table fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farflung.plans.limits import BLOCK_BYTES_KEY, BROADCAST_BYTES_KEY, TILE_POINTS_KEY
from tests.odd_tables import write_edge_case_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_blocks(configure):
    """Lower the block and tile size limits so a few hundred points span multiple tasks."""
    configure({BLOCK_BYTES_KEY: 8000, TILE_POINTS_KEY: 40})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    """Run a test with the default settings, then again with broadcast joins disabled."""
    if request.param == "shuffled":
        configure({BROADCAST_BYTES_KEY: 0, BLOCK_BYTES_KEY: 2000})
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="session")
def given_tables():
    return Tables(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), 300)


@pytest.fixture(scope="session", params=["given", "odd", "single", "empty"])
def tables(request, spark, tmp_path_factory):
    if request.param == "given":
        return request.getfixturevalue("given_tables")
    n_rows = {"odd": 600, "single": 1, "empty": 0}[request.param]
    return write_edge_case_tables(tmp_path_factory.mktemp(request.param), n_rows)
