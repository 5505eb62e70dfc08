"""Streaming loads: the export into a typed table, the telemetry feed into an event table.

Both write through Spark's exactly-once Parquet file sink, whose commit log in
the checkpoint guarantees that a restarted query neither loses nor repeats a
micro-batch.

``start_stats_stream_load`` sends rows that arrive more than 48 hours after
their match ended to a side table and appends every other row, typed, to a
version log; the typed table is the newest version per ``Id`` over that log
(``typed_table``).  Appending versions and resolving them on read keeps every
write an append, so a restart can never merge a row twice.

``start_feed_stream_load`` appends every delivered event to a log in the same
way.  ``event_table`` keeps the earliest received copy of each event, wherever
its copies arrived and however long after each other; late events are kept
however late they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropzone.functions import lenient_float, lenient_int, utc_day
from dropzone.operators import earliest_per_key, latest_per_key
from dropzone.sources import EXPORT_SCHEMA
from dropzone.streaming.sources import FEED_COLUMNS, export_stream, feed_stream

LATE_AFTER = "INTERVAL 48 HOURS"
TYPED_COLUMNS = ["Id", "matchId", "account_id", "kills", "walkDistance", "winPlacePerc", "endedAt", "loadedAt"]


def append_stream(df: DataFrame, path: str, checkpoint: str, name: str, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, until its input is consumed."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def start_stats_stream_load(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1
) -> list[StreamingQuery]:
    """Start (or resume) the typed load of the streamed export and its late-row side table."""
    stream = export_stream(spark, landing_dir, files_per_batch)
    late = F.col("loadedAt") > F.col("endedAt") + F.expr(LATE_AFTER)
    typed = stream.where(~late).select(
        "Id", "matchId", "account_id", lenient_int("kills").alias("kills"),
        lenient_float("walkDistance").alias("walkDistance"), lenient_float("winPlacePerc").alias("winPlacePerc"),
        "endedAt", "loadedAt", utc_day("loadedAt").alias("load_day"),
    )
    versions = append_stream(
        typed, os.path.join(out_dir, "versions"), os.path.join(out_dir, "_checkpoint_versions"), "stats_versions",
        partition_by=("load_day",),
    )
    side = append_stream(
        stream.where(late).select(*EXPORT_SCHEMA.names), os.path.join(out_dir, "late_rows"),
        os.path.join(out_dir, "_checkpoint_late"), "stats_late_rows",
    )
    return [versions, side]


def typed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table: newest non-late version per Id over the version log."""
    log = spark.read.parquet(os.path.join(out_dir, "versions")).select(*TYPED_COLUMNS)
    return latest_per_key(log, ["Id"], "loadedAt")


def start_feed_stream_load(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start (or resume) the log of delivered events, partitioned by event day."""
    events = feed_stream(spark, landing_dir, files_per_batch).withColumn("event_day", utc_day("eventTime"))
    return append_stream(events, os.path.join(out_dir, "events"), os.path.join(out_dir, "_checkpoint"), "feed_load", ("event_day",))


def event_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loaded events with their original columns, each once by its earliest received copy."""
    log = spark.read.parquet(os.path.join(out_dir, "events")).select(*FEED_COLUMNS)
    return earliest_per_key(log, ["event_id"], "receivedAt")
