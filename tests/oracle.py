"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from dataclasses import dataclass

import duckdb
from pyspark.sql import DataFrame

MONTH_TABLES = ("trip_records", "late_trip_records", "zone_lookup")


@dataclass
class Expected:
    columns: list[str]
    rows: list[tuple]


def duck(folder: str, sql: str, tables=MONTH_TABLES) -> Expected:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Expected(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        return False
    return a == b


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def assert_same(result: DataFrame, expected: Expected, ordered: bool = False, rel: float = 1e-9):
    """Same column names, same rows (as a multiset unless ``ordered``)."""
    assert result.columns == expected.columns, (result.columns, expected.columns)
    a = [tuple(_norm(x) for x in r) for r in result.collect()]
    b = [tuple(_norm(x) for x in r) for r in expected.rows]
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
