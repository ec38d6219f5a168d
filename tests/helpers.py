"""Comparison of Spark results with plain SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of a folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """Map values of both engines onto one comparable form."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted(((k, normalize(v)) for k, v in value.items()), key=lambda kv: str(kv[0])))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df, drop=()) -> Counter:
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(normalize(v) for v in row) for row in df.select(*cols).collect())


def duck_rows(con, sql: str, drop=()) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    rows = rel.fetchall()
    return [names[i] for i in keep], Counter(tuple(normalize(r[i]) for i in keep) for r in rows)


def assert_same(df, con, sql: str, drop=()) -> None:
    """The Spark frame and the SQL give the same multiset of rows."""
    names, expected = duck_rows(con, sql, drop)
    assert [c for c in df.columns if c not in drop] == names, (df.columns, names)
    got = spark_rows(df, drop)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
            f"missing {missing}; unexpected {extra}"
        )
