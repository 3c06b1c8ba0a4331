"""Shared fixtures for the Spark session and test dataset directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import spark_conf, write_tables
from tillwatch import build_session
from tillwatch.distributed.groups import MAX_GROUP_ROWS_SETTING
from tillwatch.sources.schemas import PROFILES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving to verify that wall-clock times are not shifted.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), awkward.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {PROFILES.name: awkward.profiles()}
    )


@pytest.fixture(params=["small", "odd"])
def folder(request) -> str:
    """Return the directory of each of the two datasets that every query is tested against."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def hot_groups(spark):
    """Lower the group size limit so all but the smallest groups are too large for one task."""
    with spark_conf(spark, {MAX_GROUP_ROWS_SETTING: 15}):
        yield
