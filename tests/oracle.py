"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "service_requests", "request_updates", "fact_history", "api_pages",
    "request_categories", "area_names", "area_population",
]


def duckdb_rows(sql: str, root: str, views: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the folder's tables, registered as views by name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, "b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, "nan")
        return (1, "n", round(float(v), 9))
    if isinstance(v, dt.datetime):
        return (1, "t", v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (1, "d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, "a", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return (1, "s", tuple(_norm(x) for x in v))
    return (1, "s", str(v))


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, root: str, views: dict | None = None) -> None:
    """Multiset equality of the Spark result and the SQL result (names, then rows; floats to 9 places)."""
    cols, expected = duckdb_rows(sql, root, views)
    assert cols == list(spark_df.columns), (cols, spark_df.columns)
    a = normalised(spark_df.collect())
    b = normalised(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
