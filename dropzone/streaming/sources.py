"""Streaming sources: export and telemetry files arriving in a landing folder.

Files are picked up oldest first, ``files_per_batch`` at a time.  Schemas are
declared, never inferred, so a stream starts without scanning its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dropzone.sources import EXPORT_SCHEMA

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("matchId", T.StringType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("receivedAt", T.TimestampType()),
        T.StructField("killerId", T.StringType()),
        T.StructField("killerAccount", T.StringType()),
        T.StructField("victimId", T.StringType()),
        T.StructField("victimAccount", T.StringType()),
        T.StructField("weapon_id", T.IntegerType()),
        T.StructField("damageReason", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for running streams: same context, its own SQL settings.

    Stateful streaming stages keep the partition count they start with (it is
    stored in the checkpoint) and are not coalesced adaptively, so the count is
    set to the cluster's parallelism (or ``state_partitions``) here instead of
    inheriting a batch-oriented default; the caller's session is not changed.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    return session


def export_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stats export rows as they land (Parquet files, stats as text), read in a stream session."""
    return stream_session(spark).readStream.schema(EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Kill telemetry events as they land (Parquet files), read in a stream session."""
    return stream_session(spark).readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
