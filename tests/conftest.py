"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import SparkSession

from tastemap.operators import audiences, connectivity, joins, overlap
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tastemap-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Far from UTC on purpose: no result may depend on the session's time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Generated tables at scale factor 0.01 (24,000 ratings)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Generated tables at scale factor 0.001 (2,400 ratings)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small tables with invalid records and edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@contextmanager
def changed_settings(spark, settings):
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in previous.items():
        spark.conf.set(name, value)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing, so that small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="class")
def tiny_limits(spark):
    """Lower every size threshold, so that small inputs exercise the code paths for hot keys and large tables."""
    small_partition_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    }
    with pytest.MonkeyPatch.context() as monkeypatch, changed_settings(
        spark, small_partition_settings
    ):
        monkeypatch.setattr(overlap, "MAX_CASUAL_RATINGS", 20)
        monkeypatch.setattr(joins, "TILE_ROWS", 3)
        monkeypatch.setattr(joins, "MAX_TILED_KEYS", 5)
        monkeypatch.setattr(audiences, "BLOCK_USERS", 2)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(connectivity, "EDGES_PER_MERGE", 8)
        yield
