"""Trades and form around kills, on small made-up matches with the cases at the edges."""

from __future__ import annotations

from datetime import datetime, timedelta

from dropzone.plans.duels import form_before_kill, kill_trades

START = datetime(2026, 3, 5, 23, 59, 50)


def _feed(spark, rows):
    """Deaths as (event, seconds after the start, killer, victim); accounts are named after the players' rows."""
    data = [(e, "m", START + timedelta(seconds=s), START + timedelta(days=1, seconds=s), k, k and f"acct-{k}", v) for e, s, k, v in rows]
    return spark.createDataFrame(data, "event_id long, matchId string, eventTime timestamp, receivedAt timestamp, killerId string, killerAccount string, victimId string")


def _rows(spark, rows):
    """Player rows as (Id, team, account, match, seconds after the start of its end, placement)."""
    data = [(i, m, g, a, START + timedelta(seconds=s), START + timedelta(days=2), p) for i, g, a, m, s, p in rows]
    return spark.createDataFrame(data, "Id string, matchId string, groupId string, account_id string, endedAt timestamp, loadedAt timestamp, winPlacePerc string")


def test_kill_trades(spark):
    players = _rows(spark, [(i, g, None, "m", 0, None) for i, g in (("a", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "4"), ("f", "4"))])
    feed = _feed(spark, [
        (1, 0.0, "a", "b"),  # avenged by the teammate c after exactly ten seconds, in the next time slice
        (2, 10.0, "c", "a"),  # c dies 10.001 seconds later: too late
        (3, 20.001, "d", "c"),  # d falls, which avenges nothing
        (4, 25.0, None, "d"),
        (5, 40.0, "e", "f"),  # killed by a teammate, who kills itself: no revenge
        (6, 41.0, "e", "e"),
    ])
    found = {r.event_id: (r.matchId, round(r.seconds, 6), r.avenged) for r in kill_trades(feed, players).collect()}
    assert found == {1: ("m", 10.0, True), 3: ("m", 4.999, False), 5: ("m", 1.0, False)}


def test_form_before_kill(spark):
    ends = [("1", "g", "acct-a", "m1", -90000, "0.5"), ("2", "g", "acct-a", "m1", 5, "1.0"), ("3", "g", "acct-a", "m2", 8, "NaN"), ("4", "g", "acct-a", "m3", 20, "0"), ("5", "g", "acct-00000000000000", "m1", -9, "1")]
    feed = _feed(spark, [(1, 5, "a", "x"), (2, 8, "a", "x"), (3, 21, "a", "x"), (4, 21, "00000000000000", "x"), (5, 21, "new", "x"), (6, 9, None, "x"), (7, -100000, "a", "x")])
    found = {r.event_id: (r.matches, r.mean_place) for r in form_before_kill(feed, _rows(spark, ends)).collect()}
    assert found == {1: (1, 0.5), 2: (1, 0.75), 3: (3, 0.5), 4: (0, None), 5: (0, None), 7: (0, None)}
