"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from macroloom.session import build_session
from tests import made_up
from tests.support import LARGE_INPUT_SETTINGS, settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that all jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone to verify that results do not depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the test tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Write small synthetic tables with edge-case rows and return their directory."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def large_input_plans(spark):
    """Apply Spark settings that force the query plans used for large inputs."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small_input", "large_input"])
def either_plan(request):
    """Run the test with both small-input and large-input query plans."""
    if request.param == "large_input":
        request.getfixturevalue("large_input_plans")
