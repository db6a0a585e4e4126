"""Comparing a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if hasattr(v, "item"):
        v = v.item()
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        return str(v.replace(tzinfo=None))
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted(rows_of(got), key=_sort_key)
    w = sorted(rows_of(want), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got.columns, a, b):
            if x is None or y is None:
                assert x is None and y is None, (i, col, x, y)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (i, col, x, y)
            else:
                assert str(x) == str(y), (i, col, x, y)
