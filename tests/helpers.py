"""Shared helpers of the tests: DuckDB views over the test tables and row comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    return value


def normalize(rows, columns, digits=6):
    """Rows as sorted tuples of plain values, for order-free comparison."""
    out = []
    for row in rows:
        if hasattr(row, "asDict"):
            row = [row[c] for c in columns]
        out.append(tuple(_norm(v, digits) for v in row))
    return sorted(out, key=repr)


def spark_rows(df, digits=6):
    return normalize(df.collect(), df.columns, digits)


def duck_rows(con, sql, digits=6):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalize(cur.fetchall(), cols, digits)


def assert_same(df, con, sql, digits=6):
    """The Spark result equals the DuckDB reference result as a multiset."""
    cols, expected = duck_rows(con, sql, digits)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
