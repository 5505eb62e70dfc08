"""The command line runs a named job over a folder of tables and writes its result."""

from __future__ import annotations

import os

import pytest

from dropzone.__main__ import main
from dropzone.sources import read_export, write_export_csv


def test_cli_writes_result_table(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "mode_share")
    main(["mode_share", "--input", os.path.join(data_root, "sf0.001"), "--output", out])
    rows = spark.read.parquet(os.path.join(out, "result")).collect()
    assert sorted(r["mode"] for r in rows) == ["duo", "solo", "squad"]


def test_cli_reads_a_headered_csv_export(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    csv = os.path.join(scratch_dir, "match_stats.csv")
    write_export_csv(read_export(spark, tables), csv)
    results = []
    for name, source in (("parquet", tables), ("csv", csv)):
        main(["kill_summary", "--input", source, "--output", os.path.join(scratch_dir, name)])
        results.append(spark.read.parquet(os.path.join(scratch_dir, name, "result")).collect())
    assert results[0] == results[1]


def test_cli_rejects_unknown_job(data_root, scratch_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", "--input", data_root, "--output", scratch_dir])
