"""Where jobs write their tables, and how.

Jobs that produce files write under one shared folder taken from the session:
the ``dropzone.output.dir`` setting if present, otherwise the cluster's
``spark.checkpoint.dir``.  Only a local session without either may fall back
to a private temporary folder (and registers it as its checkpoint folder);
on a cluster a machine-local folder would not be visible to the executors,
so the job refuses to run instead.

Every run writes into a new subfolder, so nothing written earlier is ever
replaced or removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "dropzone.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs (see module doc); also makes sure checkpoints have a folder.

    A checkpoint folder already set on the session is left alone; only an
    unset one is pointed at the shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(OUTPUT_SETTING, None)
    checkpoint = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint or os.path.join(configured, "checkpoints"))
        return configured
    if checkpoint:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint)
        return checkpoint
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {OUTPUT_SETTING} or spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="dropzone-")
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root (``job`` is a plain name)."""
    if not job or "/" in job or "\\" in job or job.startswith("."):
        raise ValueError(f"run name must be a plain name, not {job!r}")
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
