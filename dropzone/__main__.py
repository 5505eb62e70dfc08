"""Command line: run one job over a folder of tables and write its result.

    python -m dropzone chart_tables --input /data/tables --output /shared/out
    python -m dropzone kill_summary --input /data/tables --output /shared/out/kill_summary

Every job of ``dropzone.jobs`` can be named.  ``--output`` is a new folder for
the returned table; jobs that write several tables also place them under the
session's output folder, which ``--output`` sets.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from dropzone import jobs
from dropzone.plans.output import OUTPUT_SETTING


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dropzone", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. chart_tables or kill_summary")
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs, or a headered CSV of the stats export")
    parser.add_argument("--output", required=True, help="new folder for the job's result table")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = SparkSession.builder.appName(f"dropzone-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    spark.conf.set(OUTPUT_SETTING, os.path.join(args.output, "_work"))
    job(spark, args.input).write.mode("errorifexists").parquet(os.path.join(args.output, "result"))


if __name__ == "__main__":
    main()
