import os
import time
from pathlib import Path

import pytest

from streamlens.operators import lookups, ordered
from streamlens.session import build_session, session_settings
from streamlens.sinks.folders import FolderTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import TopicHarness, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="what the plans run on: 'awkward', 'empty' or folders under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "sf0.001,awkward").split(
            ","
        )
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use this process's time zone, which the tests assume is UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        # Allow one failure per task so that tests can exercise task retries.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset and DST expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("streamlens-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: no broadcast joins, many slices, salting."""
    monkeypatch.setattr(lookups, "ROWS_PER_PIECE", 5)
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-data and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def data_dir(request, spark, tmp_path) -> str:
    """Return the directory of each ``--tables`` dataset. ``awkward`` uses the large-data code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return write_tables(tmp_path, {})
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a named table in the test's temporary directory."""
    return lambda name, kind=FolderTable: kind(spark, str(tmp_path / name))


@pytest.fixture
def topic(spark, tmp_path):
    return TopicHarness(spark, tmp_path)
