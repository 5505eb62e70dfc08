"""Weapon sequences on a small made-up match."""

from __future__ import annotations

from datetime import datetime, timedelta

from dropzone.plans.switches import weapon_switch_paths

START = datetime(2026, 3, 5)


def test_sequences_that_two_killers_share(spark):
    weapons = spark.createDataFrame([(1, "rifle"), (2, "smg"), (3, "melee")], "weapon_id int, category string")
    # Killer c repeats its sequence, which counts once; weapon 9 is unknown, and equal neighbours are one step.
    used = {"a": [1, 1, 9, 1, 2, 3], "b": [1, 2, 3, 1], "c": [1, 2, 1, 2], "d": [3], "e": [9], None: [1, 2]}
    rows = [(100 * k + i, START, "m", START + timedelta(seconds=i), killer, w) for k, (killer, ws) in enumerate(used.items()) for i, w in enumerate(ws)]
    feed = spark.createDataFrame(rows + rows[:3], "event_id long, receivedAt timestamp, matchId string, eventTime timestamp, killerId string, weapon_id int")
    found = {r.path: (r.killers, r.share) for r in weapon_switch_paths(feed, weapons).collect()}
    assert found == {"rifle > smg": (3, 0.75), "smg > melee": (2, 0.5), "rifle > smg > melee": (2, 0.5)}
    assert weapon_switch_paths(feed.limit(0), weapons).collect() == []
