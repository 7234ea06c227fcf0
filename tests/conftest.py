"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from gaugecast.session import build_session
from tests.helpers import LARGE_DATA_SETTINGS, session_settings
from tests.synthetic import make_dirty_tables, append_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a directory with a small version of each input table, filled with edge cases."""
    return append_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables())
