"""Comparison of a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def sorted_rows(rows, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str, digits: int = 9):
    """Spark rows equal the DuckDB rows as multisets, floats rounded to ``digits``."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert names == spark_df.columns, (names, spark_df.columns)
    got = sorted_rows([tuple(r) for r in spark_df.collect()], digits)
    exp = sorted_rows(expected, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, bad[:3]
