import os
import sys

import pytest

from linkaudit import build_session
from tests.awkward import EdgeCaseGenerator
from tests.support import LARGE_INPUT_CONF, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(EdgeCaseGenerator(0).all(), ())
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(
    scope="session", params=["medium_tables", "awkward_tables", "empty_tables"]
)
def variant(request) -> tuple[str, dict[str, str]]:
    """Return the path and session settings for the realistic, edge-case or empty dataset.

    The edge-case dataset runs with salting and a non-UTC time zone.
    """
    edge_case_settings = {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    settings = edge_case_settings if request.param == "awkward_tables" else {}
    return request.getfixturevalue(request.param), settings


@pytest.fixture
def any_tables(spark, variant):
    folder, settings = variant
    with session_settings(spark, settings):
        yield folder


@pytest.fixture
def log_text(caplog):
    caplog.set_level("INFO", "linkaudit")
    return lambda: caplog.text
