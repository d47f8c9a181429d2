"""Fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from ledgerline.session import build_session
from ledgerline.sources.tables import create_dataframe, table_path
from ledgerline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # Use all cores and retry a failed task once, as on a cluster.
        "spark.master": "local[*,2]",
        # Like executors on a cluster, the Python workers cannot import this package.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ledgerline-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def table(spark):
    """Create a single-partition DataFrame from a schema and rows. Single-column rows may be scalars."""

    def create_df(schema, *rows):
        return create_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        ).coalesce(1)

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ops' warehouse"))


@pytest.fixture
def folder_of(tmp_path):
    """Write DataFrames as named Parquet tables in a temporary data directory and return its path."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(table_path(str(tmp_path / "data"), name))
        return str(tmp_path / "data")

    return write_tables


@pytest.fixture
def setting(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(setting):
    """Disable partition coalescing and auto-broadcast joins so small inputs span several tasks, like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
