"""Shared fixtures: one local Spark session, DuckDB views over the same Parquet tables, result comparison."""

from __future__ import annotations

import tempfile

import pytest

from compare import duck_for, sf_dir
from frisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="frisk-test-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    return duck_for(sf_dir("0.01"))

