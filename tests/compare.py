"""Comparing a Spark result with rows from DuckDB or hand-written rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def normalize_rows(rows, places: int = 6):
    return [tuple(_norm(v, places) for v in row) for row in rows]


def spark_rows(df: DataFrame):
    return [tuple(r) for r in df.collect()]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def _rows_close(a, b, rel: float) -> bool:
    return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(actual, expected, places: int = 6, ordered: bool = False, rel: float = 1e-9):
    """Rows equal as multisets (or in order); floats compare with a relative tolerance."""
    a = normalize_rows(actual, 12)
    e = normalize_rows(expected, 12)
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _rows_close(x, y, rel)]
    if len(a) != len(e) or bad:
        ca, ce = Counter(normalize_rows(actual, places)), Counter(normalize_rows(expected, places))
        missing = list((ce - ca).elements())[:10]
        extra = list((ca - ce).elements())[:10]
        raise AssertionError(f"\nfirst differences: {bad[:5]}\nmissing: {missing}\nextra:   {extra}\n"
                             f"({len(a)} actual vs {len(e)} expected rows)")


def assert_matches_sql(df: DataFrame, con, sql: str, places: int = 6, ordered: bool = False):
    expected = con.execute(sql).fetchall()
    actual = spark_rows(df)
    names = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    assert_same_rows(actual, expected, places, ordered)
