"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelwise.session import inline_table
from reelwise.sources.tables import Namespace
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that rejects implicit cross joins and uses a non-UTC time zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory):
    """Return the realistic, edge-case and empty snapshot directories, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_rows.write_snapshot(edge_case_dir, odd_rows.make_tables())
    odd_rows.write_snapshot(empty_dir, {})
    return {
        "typical": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: inline_table(spark, rows, schema)


@pytest.fixture
def tables(spark, tmp_path):
    """Return an empty table namespace."""
    return Namespace(spark, str(tmp_path / "tables"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore them on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
