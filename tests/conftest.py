"""Shared fixtures: one local Spark session, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from kassa.session import build_session

TABLES = ["page_log", "fiscal_log", "check_headers", "check_lines", "name_vectors"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="kassa-test-")
    session = build_session(
        "kassa-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": f"{work}/checkpoints",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist"):
        return _canon(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x)) for x in row)


def canon_rows(rows) -> list:
    return sorted((tuple(_canon(x) for x in r) for r in rows), key=_key)


def spark_rows(df) -> list:
    return canon_rows(df.collect())


def duck_rows(tables_dir: str, sql: str) -> list:
    con = duck(tables_dir)
    try:
        return canon_rows(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(actual: list, expected: list, rel: float = 1e-7) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _close(a, e, rel), f"row {i} differs:\n  got      {a}\n  expected {e}"


def _close(a, e, rel) -> bool:
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_close(x, y, rel) for x, y in zip(a, e))
    if isinstance(a, float) and isinstance(e, (float, int)) and not isinstance(e, bool):
        return math.isclose(a, e, rel_tol=rel, abs_tol=1e-9)
    if isinstance(e, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, e, rel_tol=rel, abs_tol=1e-9)
    return a == e
