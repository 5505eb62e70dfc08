"""Daily rollups of the streamed export, closing each match-end day after a grace period.

A row counts for its match-end day only if it arrives at most 24 hours after
that UTC day ends (``loadedAt <= day start + 48h``).  The rule is applied row
by row, so the result does not depend on how rows fall into micro-batches.

Each rollup is a streaming aggregation keyed by the day (as a timestamp) with a
watermark on it, in append mode: a day's rows are emitted exactly once, after
the watermark has passed it, to an exactly-once Parquet sink.  The watermark
delay is 49 hours and the stream arrives in ``loadedAt`` order, so every on-time
row of day ``d`` reaches the aggregation while ``d`` is still above the
watermark.  State holds only the days still open.

A row that claims a day which had not begun when the row arrived would move the
watermark too far.  Such rows stay out of the aggregation.  ``final_*`` reads the
closed days from the sink and adds these rows and those of days that are still
open from the landed files, with the same row rules.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropzone.functions import lenient_float, lenient_int, mode_label, utc_day, utc_day_start
from dropzone.sources import EXPORT_SCHEMA
from dropzone.streaming.sources import export_stream

GRACE = "INTERVAL 48 HOURS"
WATERMARK_DELAY = "49 hours"


def _dated(rows: DataFrame) -> DataFrame:
    start = utc_day_start("endedAt")
    dated = rows.withColumn("dayStart", start).withColumn("on_time", F.col("loadedAt") <= F.col("dayStart") + F.expr(GRACE))
    return dated.withColumn("ahead", F.col("dayStart") > F.col("loadedAt"))


def mode_rows(rows: DataFrame) -> DataFrame:
    """On-time rows with a mode: (dayStart, ahead, mode)."""
    dated = _dated(rows).select("dayStart", "on_time", "ahead", mode_label(lenient_int("numGroups")).alias("mode"))
    return dated.where(F.col("on_time") & F.col("mode").isNotNull()).select("dayStart", "ahead", "mode")


def mode_counts(rows: DataFrame) -> DataFrame:
    """Rows per (day, mode) from on-time rows; works on a stream (with watermark) or a batch."""
    kept = mode_rows(rows)
    if rows.isStreaming:
        kept = kept.where(~F.col("ahead")).withWatermark("dayStart", WATERMARK_DELAY)
    return kept.groupBy("dayStart", "mode").agg(F.count(F.lit(1)).alias("n")).select(
        utc_day("dayStart").alias("day"), "mode", "n"
    )


def ride_rows(rows: DataFrame) -> DataFrame:
    return _dated(rows).select("dayStart", "on_time", "ahead", lenient_float("rideDistance").alias("ride"), *EXPORT_SCHEMA.names)


def ride_counts(rows: DataFrame) -> DataFrame:
    """Per day: on-time rows, rows that never rode, and their percentage."""
    kept = ride_rows(rows).where(F.col("on_time")).select("dayStart", "ahead", "ride")
    if rows.isStreaming:
        kept = kept.where(~F.col("ahead")).withWatermark("dayStart", WATERMARK_DELAY)
    agg = kept.groupBy("dayStart").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ride") == 0).alias("n_zero"))
    return agg.select(
        utc_day("dayStart").alias("day"), "rows", "n_zero", (F.col("n_zero") * 100.0 / F.col("rows")).alias("pct")
    )


def _start(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def start_mode_share_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start (or resume) the per-day mode counts; closed days land in ``out_dir/closed``."""
    counts = mode_counts(export_stream(spark, landing_dir, files_per_batch))
    return _start(counts, os.path.join(out_dir, "closed"), os.path.join(out_dir, "_checkpoint"), "mode_share_stream")


def start_zero_ride_share_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1
) -> list[StreamingQuery]:
    """Start (or resume) the daily zero-ride share and the side table of late rows."""
    stream = export_stream(spark, landing_dir, files_per_batch)
    counts = _start(
        ride_counts(stream), os.path.join(out_dir, "closed"), os.path.join(out_dir, "_checkpoint_counts"),
        "zero_ride_share_stream",
    )
    late = ride_rows(stream).where(~F.col("on_time")).select(*EXPORT_SCHEMA.names)
    late_q = _start(late, os.path.join(out_dir, "late_rows"), os.path.join(out_dir, "_checkpoint_late"), "late_rows")
    return [counts, late_q]


def _all_days(spark: SparkSession, landing_dir: str, out_dir: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Counts of the closed days, and of the landed rows that those leave out."""
    landed = spark.read.schema(EXPORT_SCHEMA).parquet(landing_dir)
    try:
        closed = spark.read.parquet(os.path.join(out_dir, "closed"))
    except AnalysisException as missing:  # no day has closed yet: the sink folder holds no files
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return compute(landed)
    last = closed.agg(F.max("day")).first()[0]
    if last is None:
        return compute(landed)
    # Days close in order.
    rest = compute(landed.where((utc_day("endedAt") > F.lit(last)) | (utc_day_start("endedAt") > F.col("loadedAt"))))
    return closed.select(*rest.columns).unionByName(rest)


def final_mode_share(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Final rows per (day, mode)."""
    return _all_days(spark, landing_dir, out_dir, mode_counts).groupBy("day", "mode").agg(F.sum("n").alias("n"))


def final_zero_ride_share(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Final daily zero-ride shares."""
    days = _all_days(spark, landing_dir, out_dir, ride_counts).groupBy("day").agg(F.sum("rows").alias("rows"), F.sum("n_zero").alias("n_zero"))
    return days.withColumn("pct", F.col("n_zero") * 100.0 / F.col("rows"))
