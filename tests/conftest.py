"""Shared test fixtures. ``TEST_DATA_DIR`` must point to the folder containing the sample tables."""

from __future__ import annotations

import os

import pytest

from tarnworks.operators.upserts import ROWS_PER_PARTITION_SETTING
from tarnworks.session import build_session
from tests.support import write_dirty_copy, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        # Use a UTC offset with a half hour to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tarnworks-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_source(source, tmp_path_factory) -> str:
    """Copy the sample tables, adding nulls, duplicate rows, and skewed keys that account for a third of all rows."""
    return write_dirty_copy(source, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session", params=["source", "rough_source"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tiny_partitions(spark):
    """Split keyed table partitions at eight rows so that small inputs exercise the large-scale code paths."""
    with settings(spark, {ROWS_PER_PARTITION_SETTING: "8"}):
        yield
