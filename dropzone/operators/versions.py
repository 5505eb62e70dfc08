"""Pick one version per key from delivered rows: latest, earliest, or exactly-once.

The export re-sends corrected rows under the same ``Id`` with a later
``loadedAt``, and the telemetry feed repeats events under the same
``event_id``.  ``latest_per_key`` / ``earliest_per_key`` keep one row per key
through ``row_number() = 1`` over a window partitioned by the key; Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so repeated copies
are dropped map-side and only about one row per key crosses the network.
Keys are near-unique (a handful of copies each), so the shuffle has no skew.
Ties on the order column are broken by a fingerprint of the row, so reruns
keep the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame):
    """64-bit hash of every column: a stable tie-breaker between otherwise equal rows."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the largest ``order_col``; ties go to the largest row fingerprint."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc(), row_fingerprint(df).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``order_col``; ties go to the smallest row fingerprint."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc(), row_fingerprint(df).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_rows(export: DataFrame) -> DataFrame:
    """Current version of every export row: for each ``Id`` the row with the latest ``loadedAt``."""
    return latest_per_key(export, ["Id"], "loadedAt")


def unique_events(feed: DataFrame) -> DataFrame:
    """Each telemetry event once: for each ``event_id`` its copy with the earliest ``receivedAt``."""
    return earliest_per_key(feed, ["event_id"], "receivedAt")
