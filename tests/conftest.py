"""Shared fixtures for Spark sessions and test data folders."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kinrank.operators.joins import ROWS_PER_SPLIT_SETTING
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that simulates large data: no auto-broadcast and a low hot-key threshold.

    Its time zone is far from UTC to verify that dates don't depend on the session time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(ROWS_PER_SPLIT_SETTING, "10")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.make_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))
