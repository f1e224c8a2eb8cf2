"""Order-free comparison of query results with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ("address_detail", "address_principals", "viewports", "places")


def duck_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with the input tables registered as views under their names."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    # pandas turns a NULL double into NaN on both sides, so NaN and NULL compare equal.
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v).isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, abs_tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows; doubles equal within ``abs_tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=1e-12, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
