"""Comparison of Spark results with reference results, ignoring row order."""

import datetime as _dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _key(row):
    return tuple((x is None, x if isinstance(x, (int, float)) else str(x)) for x in row)


def rows(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for r in frame.itertuples(index=False):
        out.append(tuple(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v))
                         else _norm(v) for v in r))
    return sorted(out, key=_key)


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for col, x, y in zip(got.columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), (col, ra, rb)
                if x is not None:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (col, x, y)
            else:
                assert x == y, (col, ra, rb)
