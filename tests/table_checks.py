"""Locations of the test tables, and comparison of results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import decimal

import duckdb
import numpy as np
import pandas as pd

from derivscreen.sources.tables import FEED_TABLES, table_path


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEED_TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(x):
    if isinstance(x, np.generic):
        x = x.item()
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        return None if math.isnan(x) else float(f"{x:.9g}")
    if isinstance(x, (list, tuple, np.ndarray)):
        return str([_norm_value(v) for v in list(x)])
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, dt.datetime):
        return x.date().isoformat() if x.time() == dt.time(0) else x.isoformat(" ")
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, decimal.Decimal):
        return float(x)
    return x if isinstance(x, (int, bool)) else str(x)


def normalised(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    g, e = normalised(got), normalised(expected[list(got.columns)])
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    assert g == e
