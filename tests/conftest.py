"""Shared fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from casewright import FolderTables, Warehouse
from casewright.session import build_session
from tests.helpers import settings_applied, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, since no result may depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables_with(spark, tmp_path_factory):
    """Return a factory that builds source tables from dict rows. Omitted tables are empty."""
    return lambda **table_rows: FolderTables(
        spark, write_tables(tmp_path_factory.mktemp("data"), table_rows)
    )


@pytest.fixture
def warehouse_with(spark, tables_with, tmp_path_factory):
    """Return a factory that builds an empty warehouse backed by ``tables_with`` source tables."""
    return lambda **table_rows: Warehouse(
        spark, tmp_path_factory.mktemp("saved"), tables_with(**table_rows)
    )


@pytest.fixture
def sample_warehouse(spark, sample_data, tmp_path):
    """Return an empty warehouse backed by the smallest sample dataset."""
    return Warehouse(
        spark, tmp_path / "saved", FolderTables(spark, sample_data / "sf0.001")
    )


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(spark, settings):
        yield
