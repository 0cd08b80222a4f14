"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["rate_entries", "rate_responses", "list_responses", "coin_snapshots"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return ("f", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(_norm(x))) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300) or abs(x - y) < 1e-12
    return na == nb


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, key=None, rel=1e-9):
    """Multiset equality with a relative tolerance for doubles.

    ``key`` gives the column positions that identify a row; rows are matched
    on those after sorting, so floating noise in other columns cannot reorder.
    """
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if key is None:
        key = list(range(len(expected[0]))) if expected else []

    def row_key(r):
        return _sort_key([r[i] for i in key])

    a_sorted, e_sorted = sorted(actual, key=row_key), sorted(expected, key=row_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            assert _close(x, y, rel), f"row {ra} != {re_}"


def check_against_sql(df, source_dir, sql, key=None, rel=1e-9, columns=None):
    if columns is not None:
        assert df.columns == columns, df.columns
    con = duck(source_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, sql), key=key, rel=rel)
