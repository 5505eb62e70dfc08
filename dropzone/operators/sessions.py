"""Gap-based sessions over ordered events per key, safe for very active keys.

A new session starts where an event lies more than ``gap`` after the previous
event of the same key.  A plain window over each key would put all events of a
very active key in one task, so events are bucketed by time first:

1. A window over ``(key, bucket)`` finds the session starts inside each bucket
   and their running count.
2. A small table with one row per ``(key, bucket)`` (first and last time,
   inner starts) decides whether each bucket's first event starts a session,
   by comparing it with the previous bucket's last event, and turns the
   per-bucket start counts into offsets with a window over the key.
3. Joining the two gives every event its session number; a grouped aggregate
   folds each session into one row.

A key's events spread over as many tasks as it has busy buckets, and only the
per-bucket table is ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 86400


def session_ids(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
    tiebreak: Sequence[str] = (),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``session_no`` (1-based per key) to every event; ``tiebreak`` orders events with equal times."""
    keys = list(keys)
    gap_us = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    bucketed = df.withColumn("_bucket", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts).asc(), *[F.col(c).asc() for c in tiebreak])
    prev = F.lag(micros).over(inner)
    flagged = bucketed.withColumn("_inner_start", F.when(prev.isNotNull() & (micros - prev > gap_us), 1).otherwise(0))
    flagged = flagged.withColumn(
        "_inner_cum", F.sum("_inner_start").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_bucket = flagged.groupBy(*keys, "_bucket").agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last"), F.sum("_inner_start").alias("_inner_total")
    )
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_key)
    per_bucket = per_bucket.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_us), 1).otherwise(0)
    )
    per_bucket = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_inner_total") + F.col("_first_start")).over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*keys, "_bucket", "_first_start", "_offset")
    joined = flagged.join(per_bucket, on=[*keys, "_bucket"])
    number = F.col("_offset") + F.col("_first_start") + F.col("_inner_cum")
    return joined.withColumn("session_no", number).drop(
        "_bucket", "_inner_start", "_inner_cum", "_first_start", "_offset"
    )


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
    aggs: Sequence[Column] = (),
    tiebreak: Sequence[str] = (),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` and any extra aggregates."""
    tagged = session_ids(df, keys, ts, gap_seconds, tiebreak, bucket_seconds)
    return tagged.groupBy(*keys, "session_no").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), *aggs
    ).drop("session_no")
