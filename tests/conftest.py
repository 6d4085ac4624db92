from __future__ import annotations

import os

import pytest

from martwright.session import build_session, session_settings
from martwright.sources.store import TableStore
from martwright.sources.workspace import fresh_name
from tests.support.awkward import generate_edge_case_tables, write_dataset
from tests.support.settings import STRESS_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with a UTC offset and DST.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("martwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark):
    """Yield the session, configured so that small inputs exercise the code paths for skewed keys and large tables."""
    with session_settings(spark, STRESS_SETTINGS):
        yield spark


def _dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return write_dataset(
        generate_edge_case_tables(), tmp_path_factory.mktemp("awkward"), small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    return write_dataset(
        {name: [] for name in generate_edge_case_tables()},
        tmp_path_factory.mktemp("empty"),
        small_dir,
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def namespace():
    return fresh_name("test")
