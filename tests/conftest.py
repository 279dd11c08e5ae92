"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from eventlens.session import build_session
from eventlens.sources.tables import TABLES


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", 8, app_name="eventlens-tests",
                      extra={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-test-ckpt-"))
    yield s


def duck(base: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sortable(x):
    if x is None:
        return (0, "")
    if isinstance(x, tuple) and len(x) == 2 and x[0] == "f":
        return (1, "nan" if math.isnan(x[1]) else f"{round(x[1], 4):.4f}")
    if isinstance(x, tuple):
        return (2, tuple(_sortable(y) for y in x))
    return (1, repr(x))


def _key(row):
    return tuple(_sortable(x) for x in row)


def _close(a, b):
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f":
        if not (isinstance(b, tuple) and len(b) == 2 and b[0] == "f"):
            return b is not None and not isinstance(b, str) and math.isclose(a[1], float(b), rel_tol=1e-9, abs_tol=1e-6)
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, tuple) and len(b) == 2 and b[0] == "f":
        return _close(b, a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns):
    """Compare two row sets ignoring order, floats within a small tolerance."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"rows differ for {columns}:\n spark {a}\n  ref  {b}"
