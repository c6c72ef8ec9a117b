"""Shared fixtures for the Spark session and the raw archives."""

import os
import shutil
from contextlib import ExitStack
from pathlib import Path

import pytest

from gridhouse.runtime.session import build_session, temporary_settings
from gridhouse.sources.warehouse import Warehouse
from gridhouse.warehouse.load import load_from_raw
from tests import archives


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gridhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return archives.write(
        tmp_path_factory.mktemp("odd"), archives.make_edge_case_archive()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return archives.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_dir, tmp_path_factory):
    """Load the shared edge-case warehouse. Tests that modify it must use ``copy_warehouse``."""
    return load_from_raw(spark, odd_dir, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def copy_warehouse(spark, odd_warehouse, tmp_path_factory):
    """Return a factory that creates a fresh copy of the edge-case warehouse."""

    def make_copy() -> Warehouse:
        location = tmp_path_factory.mktemp("copy") / "warehouse"
        return Warehouse(spark, str(shutil.copytree(odd_warehouse.location, location)))

    return make_copy


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )
