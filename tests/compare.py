"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ["text_records", "int_records", "raw_records", "topic_catalog",
          "committed_offsets", "store_snapshot", "count_changelog", "changelog_positions"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, want = rows_of_sql(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = rows_of_spark(df)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"rows spark={sum(got.values())} sql={sum(want.values())}; "
            f"only in spark: {extra}; only in sql: {missing}")
