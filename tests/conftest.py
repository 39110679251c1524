"""Shared fixtures: one local Spark session and the folder of landed test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import math
import os
import datetime as dt

import duckdb
import pytest

from tankobon.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="tankobon-tests", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


def norm(v):
    """Make Spark and DuckDB values comparable: round floats, drop zones, tuple lists."""
    if v is None:
        return None
    if isinstance(v, float):
        # Nudged, so that means lying between two roundings go the same way in both engines.
        return None if math.isnan(v) else round(v * (1 + 1e-12), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(root: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
