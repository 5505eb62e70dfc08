"""Loads: reruns leave the typed table and the upsert table unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dropzone.plans import load
from dropzone.sources import read_export


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_rerunning_daily_batches_changes_nothing(spark, data_root, scratch_dir):
    export = read_export(spark, os.path.join(data_root, "sf0.001"))
    table = os.path.join(scratch_dir, "table")
    first = _rows(load.replay_daily_batches(export, table, os.path.join(scratch_dir, "work1")))
    assert _rows(load.replay_daily_batches(export, table, os.path.join(scratch_dir, "work2"))) == first


def test_every_delivery_of_a_day_is_merged(spark, data_root, scratch_dir):
    export = read_export(spark, os.path.join(data_root, "sf0.001")).where("account_id is not null")
    halves = [export.where(F.pmod(F.hash("Id"), F.lit(2)) == k) for k in range(2)]
    table = os.path.join(scratch_dir, "table")
    os.makedirs(os.path.join(table, "load_day=2026-03-02", "_temporary"))  # as a failed write leaves it
    for half in halves:
        load.upsert_batch(spark, table, half, "2026-03-02")
    assert load.table_state(spark, table).count() == export.select("Id").distinct().count()


def test_rerunning_the_typed_load_gives_the_same_table(spark, data_root, scratch_dir):
    export = read_export(spark, os.path.join(data_root, "odd"))
    first = _rows(load.stats_load(export, scratch_dir))
    second = _rows(load.stats_load(export, scratch_dir))
    assert first == second
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "*", "quarantine"))
    assert quarantine.count() > 0 and all(r["failing_columns"] for r in quarantine.collect())


def test_exact_results_do_not_depend_on_partitioning(spark, data_root):
    from dropzone.plans import items, kills, modes, movement

    export = spark.read.parquet(os.path.join(data_root, "odd", "match_stats.parquet"))
    analyses = (kills.kill_summary, kills.kill_distribution, items.item_placement_curve, modes.mode_share,
                movement.walk_histogram, movement.ride_summary)
    for analysis in analyses:
        results = {tuple(_rows(analysis(export.repartition(n)))) for n in (1, 3, 11)}
        assert len(results) == 1, analysis.__name__
