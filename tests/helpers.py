"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from starledger import schemas

def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    for t in schemas.ALL_INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def bag_difference(left_rows, right_rows) -> str | None:
    """None when both are the same bag of rows (floats compared closely)."""
    left = sorted((tuple(_norm(v) for v in r) for r in left_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in right_rows), key=_key)
    if len(left) != len(right):
        return f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            return f"{a} vs {b}"
    return None


def assert_matches_sql(df, con, sql: str) -> None:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    diff = bag_difference(df.collect(), res.fetchall())
    assert diff is None, diff
