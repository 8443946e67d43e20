"""Shared fixtures: one local Spark session, the test-data folder and a SQL-twin comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import pytest

from fleetkpi.session import build_session
from fleetkpi.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="fleetkpi-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


def _norm(value):
    if isinstance(value, dt.datetime):
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        return value
    if hasattr(value, "is_finite") and not isinstance(value, int):
        return float(value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 6)))
        else:
            key.append((1, v))
    return tuple(key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def run_twin(root: Path, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows: list[tuple], twin_rows: list[tuple], ordered: bool = False) -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in twin_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} column {j}: {x!r} != {y!r}\n spark {a}\n twin  {b}"
