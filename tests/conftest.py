"""Shared fixtures for the Spark session and input directories."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from cabinmart.session import build_session
from cabinmart.sources.files import Location
from tests.market import build_dirty_tables, build_valid_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so run all tests in one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_sql(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing():
    """Return a context manager that simulates a job crash just before a table is published."""

    @contextmanager
    def simulate_crash(table_name, after_publications=0):
        original_move_to = Location.move_to
        call_counter = itertools.count()

        def move_or_fail(source, target):
            if (
                f"/{table_name}/" in target.uri
                and next(call_counter) >= after_publications
            ):
                raise OSError("stopped for the test")
            original_move_to(source, target)

        with patch.object(Location, "move_to", move_or_fail), pytest.raises(
            Exception, match="stopped for the test"
        ):
            yield

    return simulate_crash


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def clean_dir(tmp_path):
    return write_tables(tmp_path / "clean", **build_valid_tables())


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "lake")
