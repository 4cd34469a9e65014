"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = (
    "topic_records", "binlog_entries", "text_lines", "kv_entries", "ad_registry",
    "daily_metrics", "group_offsets", "visit_log",
)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (``sf0.001``, ``odd`` ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(v.asDict() if hasattr(v, "asDict") else v) for v in r))
    return sorted(out, key=_key)


def _duck_value(v):
    """DuckDB may return a map as a list of key/value entries; make it a dict like Spark's."""
    if isinstance(v, list) and v and all(isinstance(e, dict) and set(e) == {"key", "value"} for e in v):
        return {e["key"]: e["value"] for e in v}
    return v


def duck_rows(con, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(_duck_value(v)) for v in r) for r in rows), key=_key)


def assert_same(df, con, sql: str, rel: float = 0.0) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if rel == 0.0:
        diff = [(a, b) for a, b in zip(got, want) if a != b]
        assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
        return
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)) and y:
                assert math.isclose(x, y, rel_tol=rel), (a, b)
            else:
                assert x == y, (a, b)
