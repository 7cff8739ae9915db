"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("watch_logs", "movies", "users", "playback_events", "subscriptions")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if not os.path.exists(path):  # tables made for a test hold only what it needs
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(tuple(value), digits)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "__int__") and type(value).__name__ in ("Decimal", "int"):
        return int(value)
    return value


def normalised(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9, rel: float = 1e-8) -> None:
    """Equal as multisets; floats equal to ``digits`` significant digits or within ``rel``."""
    columns, expected = duck_rows(sql, data_dir)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normalised(spark_df.collect(), digits)
    want = normalised(expected, digits)
    missing = list((want - got).elements())
    extra = list((got - want).elements())
    for row in list(missing):
        match = next((i for i, other in enumerate(extra) if _close(row, other, rel)), None)
        if match is not None:
            missing.remove(row)
            extra.pop(match)
    assert not missing and not extra, f"missing {missing[:5]} extra {extra[:5]}"
