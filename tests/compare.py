"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "watch_sessions", "session_csv_rows", "watch_events", "show_catalog", "request_log", "access_log",
    "data_policies", "lineage_sources", "lineage_steps",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.sql("SET TimeZone = 'UTC'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if v.__class__.__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    # Floats are sorted at reduced precision so that values equal within the
    # tolerance sort together.
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Spark result and DuckDB result hold the same rows, in any order."""
    columns, expected = duckdb_rows(sql, data_dir)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b, rel, abs_) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]}"
