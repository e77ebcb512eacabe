import os
from pathlib import Path

import pytest

from millcast.session import build_session
from millcast.sources.lakehouse import Lakehouse
from tests.odd_tables import odd_tables
from tests.rows import write_sources


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Four cores, and two attempts per task.
    session = build_session("local[4, 2]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_sources() -> str:
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sources() -> str:
    """Path to a sample dataset with enough series to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables(), ())
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))
