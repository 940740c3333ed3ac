"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from rinkstats import Feeds, Warehouse, build_session
from tests import small_league
from tests.landing import write_data_folder
from tests.messy_league import generate_messy_league


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def season_dir(data_root) -> str:
    """Return the path to a realistic season of a few hundred games."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_season_dir(data_root) -> str:
    """Return the path to a season with enough games to measure model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), generate_messy_league(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    checkpoints = {"last_update": generate_messy_league(seed=1)["last_update"]}
    return write_data_folder(tmp_path_factory.mktemp("empty"), checkpoints)


@pytest.fixture(scope="session")
def small_feeds(spark, tmp_path_factory) -> Feeds:
    return Feeds(
        spark, write_data_folder(tmp_path_factory.mktemp("small"), small_league.TABLES)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable partition coalescing and auto broadcast joins so small data is planned like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
