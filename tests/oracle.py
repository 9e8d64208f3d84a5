"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows.

Floats are rounded to six places, NaN reads as NULL, arrays become tuples and
maps become sorted tuples of entries, so values that are equal in meaning
compare equal across the two engines.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("interactions", "user_map", "book_map", "books", "book_genres", "reviews", "shelf_dates")


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if hasattr(v, "asDict"):
        return normalise(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((normalise(k), normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return normalise(v.item())
    return v


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(normalise(v) for v in r)] += 1
    return out


def assert_same_rows(df, base_dir: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duckdb_rows(base_dir, sql)
    if ordered:
        g = [tuple(normalise(v) for v in r) for r in got]
        w = [tuple(normalise(v) for v in r) for r in want]
        assert g == w, f"ordered rows differ: first got {g[:3]} want {w[:3]}"
        return
    g, w = multiset(got), multiset(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(
            f"rows differ: got {sum(g.values())} want {sum(w.values())}; extra {extra}; missing {missing}"
        )
