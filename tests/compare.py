"""Order-free comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def normalise(v):
    """One comparable Python value: NA to None, integral floats to int, midnight datetimes to dates."""
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(normalise(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    if a != b:
        only_got = [r for r in a if r not in set(b)][:5]
        only_exp = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; only got {only_got}; only expected {only_exp}")
