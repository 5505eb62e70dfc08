"""Ranking rules on rows the test builds (all made up for the test)."""

from __future__ import annotations

from datetime import datetime

from dropzone.plans import kills
from dropzone.sources import EXPORT_COLUMNS


def _row(row_id, account, kills_text, loaded):
    values = {c: None for c in EXPORT_COLUMNS}
    values.update(Id=row_id, groupId="g", matchId="m", account_id=account, kills=kills_text,
                  endedAt=datetime(2026, 3, 2), loadedAt=loaded)
    return tuple(values[c] for c in EXPORT_COLUMNS)


def test_top_killers_ties_placeholder_and_current_versions(spark):
    t1, t2 = datetime(2026, 3, 2, 1), datetime(2026, 3, 2, 2)
    rows = [
        _row("1", "acct-b", "5", t1),
        _row("2", "acct-a", "5", t1),
        _row("3", "acct-B", "5", t1),
        _row("4", "acct-00000000000000", "50", t1),
        _row("5", None, "40", t1),
        _row("6", "acct-c", "9", t1),
        _row("6", "acct-c", "1", t2),
        _row("7", "acct-d", "NA", t1),
    ]
    schema = ", ".join(f"{c} {'timestamp' if c in ('endedAt', 'loadedAt') else 'string'}" for c in EXPORT_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    got = [(r["rank"], r["account_id"], r["kills"]) for r in kills.top_killers(df, k=4).orderBy("rank").collect()]
    assert got == [(1, "acct-B", 5), (2, "acct-a", 5), (3, "acct-b", 5), (4, "acct-c", 1)]
