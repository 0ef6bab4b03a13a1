"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("adjacency_lines", "friend_events", "sessions", "corpus_lines", "skip_patterns")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows(records) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same(df, sql: str, base_dir: str) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    con = duck(base_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    expected = rows(rel.fetchall())
    assert df.columns == duck_cols, (df.columns, duck_cols)
    got = rows(df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
    return len(got)
