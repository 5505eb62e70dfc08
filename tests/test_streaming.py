"""Streaming jobs on small files the tests write: late rows, restarts and repeated events.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dropzone.sources import EXPORT_COLUMNS, EXPORT_SCHEMA
from dropzone.streaming import (
    event_table,
    final_mode_share,
    start_feed_stream_load,
    start_kills_per_window_stream,
    start_mode_share_stream,
    start_stats_stream_load,
    typed_table,
    window_counts,
)
from dropzone.streaming.sources import FEED_SCHEMA

T0 = datetime(2026, 3, 2, 12, 0, 0)


def _export_row(row_id, ended, loaded, num_groups="30", kills="1"):
    values = {c: None for c in EXPORT_COLUMNS}
    values.update(Id=row_id, groupId="g", matchId="m", account_id="acct", kills=kills, numGroups=num_groups,
                  walkDistance="10.5", winPlacePerc="0.5", endedAt=ended, loadedAt=loaded)
    return tuple(values[c] for c in EXPORT_COLUMNS)


def _land(spark, rows, schema, folder, name, order):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (time.time() - 1000 + order, time.time() - 1000 + order))
    return path


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_mode_share_stream_counts_on_time_rows_across_a_restart(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    day1 = T0
    first = [
        _export_row("a", day1, day1 + timedelta(hours=1)),
        _export_row("b", day1, day1 + timedelta(hours=30), num_groups="60"),
        _export_row("c", day1, day1 + timedelta(hours=1), num_groups="NA"),
    ]
    _land(spark, first, EXPORT_SCHEMA, landing, "f1", 1)
    _run(start_mode_share_stream(spark, os.path.join(landing, "*"), out))
    second = [
        _export_row("d", day1, day1 + timedelta(hours=37)),
        _export_row("e", day1, day1 + timedelta(hours=60)),
        _export_row("f", day1 + timedelta(days=4), day1 + timedelta(days=4, hours=1), num_groups="10"),
    ]
    _land(spark, second, EXPORT_SCHEMA, landing, "f2", 2)
    _run(start_mode_share_stream(spark, os.path.join(landing, "*"), out))
    final = {(r["day"].isoformat(), r["mode"]): r["n"] for r in final_mode_share(spark, os.path.join(landing, "*"), out).collect()}
    # The 2 March grace period ends at 00:00 on 4 March: b (loaded 18:00 on 3 March) counts,
    # d (01:00 on 4 March) and e arrive too late, and c has no mode.
    assert final == {("2026-03-02", "duo"): 1, ("2026-03-02", "solo"): 1, ("2026-03-06", "squad"): 1}
    closed = spark.read.parquet(os.path.join(out, "closed"))
    assert closed.where(F.col("day") == "2026-03-02").count() == 2


def test_stats_stream_load_keeps_newest_on_time_version(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    rows1 = [_export_row("a", T0, T0 + timedelta(hours=1), kills="1"), _export_row("b", T0, T0 + timedelta(hours=50))]
    rows2 = [_export_row("a", T0, T0 + timedelta(hours=5), kills="4"), _export_row("a", T0, T0 + timedelta(hours=49), kills="9")]
    _land(spark, rows1, EXPORT_SCHEMA, landing, "f1", 1)
    _run(start_stats_stream_load(spark, os.path.join(landing, "*"), out))
    _land(spark, rows2, EXPORT_SCHEMA, landing, "f2", 2)
    _run(start_stats_stream_load(spark, os.path.join(landing, "*"), out))
    _run(start_stats_stream_load(spark, os.path.join(landing, "*"), out))
    table = {r["Id"]: r["kills"] for r in typed_table(spark, out).collect()}
    assert table == {"a": 4}
    late = spark.read.parquet(os.path.join(out, "late_rows"))
    assert sorted(r["Id"] for r in late.collect()) == ["a", "b"]
    assert spark.read.parquet(os.path.join(out, "versions")).count() == 2


def test_feed_stream_load_drops_repeats_keeps_late_events(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")

    def event(eid, when, received, distance):
        return (eid, "m", when, received, "k", None, "v", None, 101, "head", distance)

    first = [event(1, T0, T0 + timedelta(minutes=1), 10.0), event(2, T0, T0 + timedelta(minutes=2), 20.0)]
    second = [event(1, T0, T0 + timedelta(hours=3), 99.0), event(3, T0 - timedelta(days=2), T0 + timedelta(hours=4), 30.0)]
    _land(spark, first, FEED_SCHEMA, landing, "f1", 1)
    _run(start_feed_stream_load(spark, os.path.join(landing, "*"), out))
    _land(spark, second, FEED_SCHEMA, landing, "f2", 2)
    _run(start_feed_stream_load(spark, os.path.join(landing, "*"), out))
    got = {r["event_id"]: r["distance"] for r in event_table(spark, out).collect()}
    assert got == {1: 10.0, 2: 20.0, 3: 30.0}


def test_mode_share_stream_final_table_before_any_day_closes(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _land(spark, [_export_row("a", T0, T0 + timedelta(hours=2), num_groups="5")], EXPORT_SCHEMA, landing, "f1", 1)
    _run(start_mode_share_stream(spark, os.path.join(landing, "*"), out))
    final = [(r["day"].isoformat(), r["mode"], r["n"]) for r in final_mode_share(spark, os.path.join(landing, "*"), out).collect()]
    assert final == [("2026-03-02", "squad", 1)]


def test_earliest_copy_wins_within_a_micro_batch(spark, scratch_dir):
    """Two files arrive together; the larger one holds the later copies."""
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")

    def events(ids, minutes, distance):
        return [(i, "m", T0, T0 + timedelta(minutes=minutes), "k", None, "v", None, 101, "head", distance) for i in ids]

    _land(spark, events(range(2000), 60 * 24 * 9, 9.0), FEED_SCHEMA, landing, "f1", 1)
    _land(spark, events(range(50), 5, 1.0), FEED_SCHEMA, landing, "f2", 2)
    _run(start_feed_stream_load(spark, os.path.join(landing, "*"), out, files_per_batch=2))
    table = event_table(spark, out)
    assert table.count() == 2000 and table.where("distance = 1").count() == 50
    _run(start_kills_per_window_stream(spark, os.path.join(landing, "*"), out + "-windows", files_per_batch=2))
    assert [(r.deaths, r.kills) for r in window_counts(spark, out + "-windows").collect()] == [(50, 50)]


def test_a_match_end_in_the_future_closes_no_day(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")

    def hours(h):
        return T0 + timedelta(hours=h)

    _land(spark, [_export_row("a", T0, hours(1)), _export_row("x", hours(24 * 300), hours(1))], EXPORT_SCHEMA, landing, "f1", 1)
    _run(start_mode_share_stream(spark, os.path.join(landing, "*"), out))
    _land(spark, [_export_row("b", T0, hours(2)), _export_row("c", hours(24 * 5), hours(24 * 5 + 1))], EXPORT_SCHEMA, landing, "f2", 2)
    _run(start_mode_share_stream(spark, os.path.join(landing, "*"), out))
    final = {r["day"].isoformat(): r["n"] for r in final_mode_share(spark, os.path.join(landing, "*"), out).collect()}
    assert final == {"2026-03-02": 2, "2026-03-07": 1, "2026-12-27": 1}
