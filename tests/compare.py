"""Compare a Spark result with a DuckDB statement of the same result, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from bazaar.sources.feeds import FEEDS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str, tables=FEEDS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def _round_floats(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def assert_same_rows(spark_df, base: str, sql: str, tables=FEEDS) -> None:
    """Spark rows equal DuckDB rows: same columns, same multiset of values."""
    cols, expected = duckdb_rows(base, sql, tables)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    got.sort(key=lambda r: _key(_round_floats(r)))
    want.sort(key=lambda r: _key(_round_floats(r)))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"Spark {g}\nDuckDB {w}"
