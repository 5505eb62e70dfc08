"""Deaths and kills per ten-minute window of the telemetry stream.

Each event counts once, by its earliest received copy, in the 10-minute tumbling
window of its ``eventTime`` aligned to 00:00 UTC.  A copy is dropped when it
arrives more than 30 minutes after its window ends.  That rule is applied row by
row before anything else, so a late copy never stands in for a timely one and
results do not depend on micro-batch boundaries.

The stream appends the timely copies to an event log through Spark's
exactly-once file sink, partitioned by event day.  ``window_counts`` resolves
repeats and counts on read, so neither a restart nor the time between two copies
changes the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropzone.functions import utc_day
from dropzone.operators import earliest_per_key
from dropzone.streaming.loads import append_stream
from dropzone.streaming.sources import feed_stream

WINDOW = "10 minutes"
ALLOWED_LATENESS = "INTERVAL 30 MINUTES"


def counted_events(events: DataFrame) -> DataFrame:
    """Events inside their lateness allowance, tagged with their window."""
    tagged = events.withColumn("w", F.window("eventTime", WINDOW))
    return tagged.where(F.col("receivedAt") <= F.col("w.end") + F.expr(ALLOWED_LATENESS))


def start_kills_per_window_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start (or resume) the log of timely events under ``out_dir/timely``."""
    timely = counted_events(feed_stream(spark, landing_dir, files_per_batch)).select(
        "event_id", "receivedAt", "killerId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), utc_day("eventTime").alias("event_day")
    )
    return append_stream(timely, os.path.join(out_dir, "timely"), os.path.join(out_dir, "_checkpoint"), "kills_per_window", ("event_day",))


def window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deaths and kills per window over the earliest timely copy of each event."""
    events = earliest_per_key(spark.read.parquet(os.path.join(out_dir, "timely")), ["event_id"], "receivedAt")
    return events.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("deaths"), F.count("killerId").alias("kills"))
