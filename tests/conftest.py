"""Fixtures for the shared Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from tabwright.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset and daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(Path(small_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return write_empty_tables(Path(small_dir), tmp_path_factory.mktemp("empty"))
