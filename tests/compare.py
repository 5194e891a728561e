"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((str(k), _norm(x)) for k, x in v))
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def assert_same_rows(spark_df, ref: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same multiset of rows; floats compared with tolerance."""
    columns = list(spark_df.columns)
    assert list(ref.columns) == columns, (list(ref.columns), columns)
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    exp = rows_of(ref.to_dict("records"), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    float_cols = [i for i, c in enumerate(columns)
                  if any(isinstance(r[i], float) for r in got + exp)]

    def sortable(row):
        return tuple(("~" if i in float_cols else "") + ("" if x is None else str(x)) if i not in float_cols
                     else 0 for i, x in enumerate(row))

    got.sort(key=sortable)
    exp.sort(key=sortable)
    for g, e in zip(got, exp):
        for i, (a, b) in enumerate(zip(g, e)):
            if i in float_cols and a is not None and b is not None:
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (columns[i], g, e)
            else:
                assert a == b, (columns[i], g, e)
