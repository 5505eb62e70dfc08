"""Readers: the headered CSV text path gives the same analyses as the Parquet path."""

from __future__ import annotations

import os

from dropzone.plans import kills, modes, movement
from dropzone.sources import read_export, read_export_csv, write_export_csv



def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_csv_round_trip_keeps_text_and_results(spark, scratch_dir, data_root):
    root = os.path.join(data_root, "odd")
    export = read_export(spark, root)
    path = os.path.join(scratch_dir, "export_csv")
    write_export_csv(export, path)
    back = read_export_csv(spark, path)
    assert back.columns == export.columns
    assert {f.dataType.simpleString() for f in back.schema.fields if f.name not in ("endedAt", "loadedAt")} == {"string"}
    for analysis in (kills.kill_summary, kills.kill_distribution, modes.mode_share, movement.zero_ride_share):
        assert _rows(analysis(back)) == _rows(analysis(export))


def test_csv_keeps_line_breaks_within_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "breaks_csv")
    rows = [("a", "one\ntwo"), ("b", 'quoted "x"\n\n'), ("c", None)]  # made-up values
    write_export_csv(spark.createDataFrame(rows, "Id string, kills string"), path)
    assert sorted((r["Id"], r["kills"]) for r in read_export_csv(spark, path, line_breaks=True).collect()) == rows


def test_csv_reader_binds_columns_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reordered.csv")
    # A made-up export file with reordered, missing and extra columns.
    with open(path, "w") as fh:
        fh.write("kills,Id,extra\n 3,a,x\n1.9,b,y\nNA,c,z\n")
    df = read_export_csv(spark, path)
    got = {r["Id"]: (r["kills"], r["numGroups"], r["extra"]) for r in df.collect()}
    assert got == {"a": (" 3", None, "x"), "b": ("1.9", None, "y"), "c": ("NA", None, "z")}


def test_spread_only_redistributes_scans_with_too_few_splits(spark, scratch_dir):
    from dropzone.sources.export import spread

    one = os.path.join(scratch_dir, "one")
    spark.range(1000).coalesce(1).write.parquet(one)
    small = spark.read.parquet(one)
    assert spread(small).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = os.path.join(scratch_dir, "many")
    spark.range(1000).repartition(spark.sparkContext.defaultParallelism).write.parquet(many)
    wide = spark.read.parquet(many)
    assert spread(wide) is wide
