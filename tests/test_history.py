"""The stats table that keeps every day's state: interrupted, repeated and later loads."""

from __future__ import annotations

import os
from datetime import date

import pytest

from dropzone.plans import history
from dropzone.sources import read_export


def _state(spark, table, day):
    return sorted(map(str, history.states_as_of(spark, table, [day]).collect()))


def test_an_interrupted_load_keeps_complete_days_and_is_continued(spark, data_root, scratch_dir, monkeypatch):
    export = read_export(spark, os.path.join(data_root, "sf0.001"))
    whole, broken = (os.path.join(scratch_dir, name) for name in ("whole", "broken"))
    days = history.load_new_days(export, whole)
    add, added = history.add_day, []

    def add_five(*args):
        if len(added) == 5:
            raise RuntimeError("stopped for the test")
        added.append(args[2])
        add(*args)

    monkeypatch.setattr(history, "add_day", add_five)
    with pytest.raises(RuntimeError):
        history.load_new_days(export, broken)
    monkeypatch.undo()
    assert sorted(history.loaded_days(spark, broken)) == days[:5]
    assert _state(spark, broken, days[4]) == _state(spark, whole, days[4])
    assert history.load_new_days(export, broken) == days[5:]
    assert _state(spark, broken, days[-1]) == _state(spark, whole, days[-1])
    assert history.load_new_days(export, broken) == []


def test_later_days_never_change_an_earlier_state(spark, data_root, scratch_dir):
    export = read_export(spark, os.path.join(data_root, "sf0.001"))
    day = date(2026, 4, 10)
    history.load_new_days(export.where("loadedAt < '2026-04-11'"), scratch_dir)
    before = _state(spark, scratch_dir, day)
    assert history.load_new_days(export, scratch_dir)[0] > day
    assert _state(spark, scratch_dir, day) == before


def test_a_table_without_the_day_says_so(spark, scratch_dir):
    with pytest.raises(ValueError):
        history.states_as_of(spark, scratch_dir, [date(2026, 4, 1)])
