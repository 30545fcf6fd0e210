"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from snowloom.session import build_session
from tests.dirty_tables import write_dirty_input_tables
from tests.support import LARGE_DATA_CONFIG, LOCAL_SESSION_CONFIG, new_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a session with default query planning, which treats all test tables as small."""
    session = build_session("snowloom-tests", LOCAL_SESSION_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-table code paths regardless of table size."""
    return new_session(spark, LARGE_DATA_CONFIG)


@pytest.fixture(params=["spark", "large"], ids=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-table and large-table sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with a few hundred rows, nearly all containing dirty data or edge cases."""
    return write_dirty_input_tables(tmp_path_factory.mktemp("dirty"))
