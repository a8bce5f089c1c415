"""Helpers that compare a Spark result with a DuckDB result or with rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _same(a, b, rel: float) -> bool:
    """Equal values; floats within ``rel``.  Null and NaN compare equal here,
    since a pandas transfer turns null doubles into NaN."""
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def to_rows(df: pd.DataFrame) -> list[tuple]:
    df = _normal(df)
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, (tuple, str)) and pd.isna(v)) else
                         (float(v) if isinstance(v, (int, np.integer)) and not isinstance(v, bool)
                          else v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Order-free comparison of two frames with the same columns."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a = sorted(to_rows(actual), key=_key)
    e = sorted(to_rows(expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(actual.columns, ra, re_):
            assert _same(va, ve, rel), f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re_}"


def assert_matches_sql(sdf, con, sql: str, rel: float = 1e-9) -> None:
    assert_same_rows(sdf.toPandas(), con.execute(sql).df(), rel)
