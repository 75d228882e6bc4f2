"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import os
import time

import duckdb
import pytest

from labaudit.session import build_session
from labaudit.sources.tables import ALL_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]

# Timestamps are compared as UTC wall-clock values.
os.environ["TZ"] = "UTC"
time.tzset()


def scale_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="labaudit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duck_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    con = duck_views(odd)
    yield con
    con.close()
