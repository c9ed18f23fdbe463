"""Comparing a Spark result with an expected table, order-insensitively."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["station_daily", "fetch_log", "stations", "watch_list"]


def duck_query(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v))
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item"):
        v = v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):+020.3f}"))
        else:
            out.append((1, str(v)))
    return out


def frame_rows(df: pd.DataFrame) -> list[list]:
    rows = [[_norm(v) for v in r] for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    """Rows equal as multisets, floats within tolerance; column names must match."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = frame_rows(actual), frame_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, (float, int)) and isinstance(ve, (float, int)) and not (
                isinstance(va, bool) or isinstance(ve, bool)
            ):
                if va is None or ve is None:
                    assert va is None and ve is None, (i, c, ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (i, c, ra, re_)
            else:
                assert va == ve, (i, c, ra, re_)
