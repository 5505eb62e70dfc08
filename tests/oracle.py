"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("match_stats", "matches", "accounts", "kill_feed", "weapons")


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[dict]]:
    """Column names and rows (Python objects, so NULL and NaN stay distinct)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _rows(records, columns):
    out = []
    for r in records:
        row = []
        for c in columns:
            row.append(_norm(r[c]))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{float(v):+.6e}") for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) or isinstance(b, str):
        return str(a) == str(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-6) -> None:
    """Spark rows equal DuckDB rows as multisets (numbers within a relative tolerance)."""
    got_pdf = [r.asDict() for r in spark_df.collect()]
    columns = list(spark_df.columns)
    want_columns, want_rows = duckdb_result(root, sql)
    assert want_columns == columns, (want_columns, columns)
    got = sorted(_rows(got_pdf, columns), key=_key)
    want = sorted(_rows(want_rows, columns), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, rel), f"column {c}: spark {a!r} vs duckdb {b!r} in rows {g} / {w}"
