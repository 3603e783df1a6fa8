"""Order-insensitive comparison of a Spark result with a reference result, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols, digits):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-7):
    """Same column names, same bag of rows; floats compared relatively."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(rows_of(actual, cols, 12), key=_key)
    e = sorted(rows_of(expected, cols, 12), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if a == e:
        return
    # Fall back to a tolerant match: sort on rounded values, compare with a relative tolerance.
    a = sorted(rows_of(actual, cols, digits), key=_key)
    e = sorted(rows_of(expected, cols, digits), key=_key)
    a_full = {i: r for i, r in enumerate(sorted(rows_of(actual, cols, 15), key=lambda r: _key(tuple(_norm(x, digits) if isinstance(x, float) else x for x in r))))}
    e_full = {i: r for i, r in enumerate(sorted(rows_of(expected, cols, 15), key=lambda r: _key(tuple(_norm(x, digits) if isinstance(x, float) else x for x in r))))}
    bad = 0
    first = None
    for i in range(len(a)):
        if not _close(a_full[i], e_full[i], rel):
            bad += 1
            first = first or (a_full[i], e_full[i])
    assert bad == 0, f"{bad} rows differ, first: {first}"


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
    return x == y
