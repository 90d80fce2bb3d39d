"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import awkward
from tillroll.session import CHECKPOINT_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks, in a time zone that exposes any reliance on UTC."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    """Input tables with a few thousand invoice lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Input tables large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    """Input tables large enough to show seasonality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    """Input tables in which nearly every row is an edge case."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))
