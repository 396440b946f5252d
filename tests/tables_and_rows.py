"""What the tests share: the test tables and comparisons of row lists.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the folder's project tables as views."""
    con = duckdb.connect()
    for t in ("member_calls", "call_deliveries", "sentiment_signals", "agents"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(actual, expected, tol=1e-6):
    """Order-insensitive comparison of two row lists, floats within ``tol``."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def scratch_files(root, apart_from):
    """All data files under the folder for passing results, but for those of one table."""
    found = {str(f) for f in Path(root.removeprefix("file:")).rglob("*") if f.is_file()}
    return {f for f in found if not f.startswith(apart_from.removeprefix("file:"))}
