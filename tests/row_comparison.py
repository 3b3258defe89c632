"""Compare the rows of a DataFrame with expected ones."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return str(v) if not isinstance(v, str) else v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(spark_df, expected_cols, expected_rows, rel: float = 1e-6, float_cols=()):
    """Compare a Spark DataFrame with expected rows as multisets.

    Columns named in ``float_cols`` are rounded for ordering, so tiny
    floating-point differences do not reorder rows.
    """
    assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    idx = [i for i, c in enumerate(expected_cols) if c in float_cols]

    def key(row):
        row = tuple(round(x, 3) if i in idx and isinstance(x, float) else x for i, x in enumerate(row))
        return _sort_key(row)

    got.sort(key=key)
    exp.sort(key=key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel)]
    assert not bad, bad[:5]
