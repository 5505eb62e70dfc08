"""Analyses of a ten-row CSV export against results worked out by hand, and the files and sentences of the reports.

The rows are made up: they sit on the mode boundaries, fail one side of the joint trim, or hold missing and malformed text.
"""

from __future__ import annotations

import os

import pytest

from dropzone import jobs
from dropzone.plans import reports
from dropzone.sources import EXPORT_COLUMNS, read_export, read_export_csv, write_export_csv

ROWS = """Id,kills,damageDealt,heals,boosts,walkDistance,rideDistance,numGroups,winPlacePerc
1,0,0,0,0,0,0,25,0
2,0,50,0,0,100,0,26,0.25
3,0,100,1,0,200,0,50,0.5
4,1,150,1,1,400,0,51,0.5
5,1,200,2,1,800,500,96,0.75
6,2,250,9,1,1600,1000,10,1
7,12,1200,2,6,3200,4000,48,1
8,0,25,0,0,50,0,1,
9,,,,,,,,0.25
10,abc,x,1.9,0,300,0,30,0.5
"""


@pytest.fixture()
def export_csv(scratch_dir) -> str:
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as out:
        out.write(ROWS)
    return path


def rows(df, *columns):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()), key=str)


def test_analyses_of_a_csv_export(spark, export_csv):
    assert rows(jobs.kill_summary(spark, export_csv), "mean", "p99", "max") == [(2.0, 12, 12)]
    assert rows(jobs.kill_distribution(spark, export_csv), "bucket", "n") == [("0", 4), ("1", 2), ("12", 1), ("2", 1), (None, 2)]
    assert rows(jobs.mode_share(spark, export_csv), "mode", "n", "pct") == [("duo", 4, 40.0), ("solo", 2, 20.0), ("squad", 3, 30.0)]
    figures = {(r.metric, r.figure): r.value for r in reports.headline_figures(read_export(spark, export_csv)).collect()}
    assert len(figures) == 20
    assert [round(figures["heals", f], 4) for f in ("mean", "p99", "max")] == [1.7778, 9, 9]
    assert [round(figures["boosts", f], 4) for f in ("mean", "p99", "max")] == [1.0, 6, 6]
    assert [round(figures["rideDistance", f], 4) for f in ("mean", "p99", "max")] == [611.1111, 4000, 4000]
    assert (figures["zero_ride", "n"], figures["zero_ride", "pct"]) == (6, 60)
    curve = jobs.mode_kill_placement_curve(spark, export_csv)
    assert rows(curve, "mode", "kills", "n", "mean") == [("duo", 0, 2, 0.375), ("duo", 12, 1, 1.0), ("solo", 1, 2, 0.625), ("squad", 0, 1, 0.0), ("squad", 2, 1, 1.0)]
    assert jobs.walk_quantile_trim(spark, export_csv).count() == 8
    assert jobs.walk_histogram(spark, export_csv).groupBy().sum("n").first()[0] == 8


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    texts = [" 3", "", None, 'say "x", y', "two\tparts ", "\\", "\\\"", "NA"]
    values = [tuple(t if c == "kills" else str(i) if c == "Id" else None for c in EXPORT_COLUMNS) for i, t in enumerate(texts)]
    schema = ", ".join(f"{c} {'timestamp' if c in ('endedAt', 'loadedAt') else 'string'}" for c in EXPORT_COLUMNS)
    path = os.path.join(scratch_dir, "texts.csv")
    write_export_csv(spark.createDataFrame(values, schema), path)
    assert {r.Id: r.kills for r in read_export_csv(spark, path).collect()} == {str(i): t for i, t in enumerate(texts)}


def test_reports_write_their_tables_and_print_their_sentences(spark, export_csv, scratch_dir, capsys):
    export = read_export(spark, export_csv)
    expected = {
        reports.kill_report: ({"schema", "preview", "summary", "kill_distribution"}, "|10|"),
        reports.zero_kill_damage_report: ({"zero_kill_damage_histogram"}, ""),
        reports.item_report: ({"item_summary", "item_placement_curve"}, "boosts: mean 1.0, 99% at most 6, max 6"),
        reports.mode_report: ({"mode_share", "mode_kill_placement_curve"}, "solo 2 rows (20.00%), duo 4 rows (40.00%), squad 3 rows (30.00%)"),
        reports.ride_report: ({"ride_histogram", "ride_summary"}, "The average player rides 611.1 m"),
        reports.movement_report: ({"walk_trimmed", "walk_histogram", "ride_summary", "zero_ride_share", "ride_histogram"}, ""),
    }
    for report, (tables, said) in expected.items():
        folder = os.path.join(scratch_dir, report.__name__)
        assert report(export, folder).count() > 0
        assert set(os.listdir(folder)) == tables
        assert said in capsys.readouterr().out.replace(" ", "" if said == "|10|" else " ")
    damage = spark.read.parquet(os.path.join(scratch_dir, "zero_kill_damage_report", "zero_kill_damage_histogram"))
    assert damage.groupBy().sum("n").first()[0] == 4
    unreadable = export.where("Id = '9'")
    assert reports.ride_report(unreadable, os.path.join(scratch_dir, "none")).first().n_total == 1
    assert "None of 1 rows has a readable ride distance." in capsys.readouterr().out
