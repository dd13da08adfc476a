"""Comparison helpers for tests: results are compared as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA:
        return None
    return v


def _cell(x):
    if isinstance(x, (list, tuple, np.ndarray)):
        return _norm(x)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return _norm(x)


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_cell(x) for x in rec) for rec in pdf[columns].itertuples(index=False, name=None)]


def rows_of_spark(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.select(*columns).collect()]


def _key(t):
    return tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0)) for x in t)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None, ordered: bool = False):
    columns = columns or list(spark_df.columns)
    got = rows_of_spark(spark_df, columns)
    exp = rows_of_pandas(expected, columns)
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert _same(a, b), f"row {i}: {a} != {b}"
