"""Skill ratings that are carried from day to day.

Every day is rated from the ratings that stood before it, and the ratings after
it are stored as a state of their own.  A run that stops anywhere is continued
after the last stored day and gives the same ratings.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, utc_day
from dropzone.operators import current_rows
from dropzone.plans.history import add_day, loaded_days, names_in
from dropzone.plans.matches import PLACEHOLDER_ACCOUNT
from dropzone.plans.output import write_table

FIRST_RATING = 1500.0
STEP = 32.0
SCALE = 400.0
STATE = "account_id string, rating double, day date"


def rated_rows(export: DataFrame) -> DataFrame:
    """What ratings are made of: ``day``, ``account_id``, ``matchId`` and ``place`` of current rows with a valid placement and a known account."""
    rows = current_rows(export.select("Id", "loadedAt", "endedAt", "matchId", "account_id", "winPlacePerc"))
    place = lenient_float("winPlacePerc").cast("double")
    rows = rows.select(utc_day("endedAt").alias("day"), "account_id", "matchId", place.alias("place"))
    return rows.where((F.col("account_id") != PLACEHOLDER_ACCOUNT) & F.col("place").between(0, 1) & F.col("day").isNotNull())


def after_day(ratings: DataFrame, rows: DataFrame) -> DataFrame:
    """The new ratings of all accounts in one more day of ``rows``, with the ``next_day`` they have rows on.

    Each row moves its account's rating by ``STEP`` times the difference between
    its placement and the one expected against the mean rating of its match.
    """
    known = rows.join(ratings, "account_id", "left").withColumn("rating", F.coalesce("rating", F.lit(FIRST_RATING)))
    # A match has at most a hundred players.
    against = F.avg("rating").over(Window.partitionBy("matchId"))
    expected = 1 / (1 + F.pow(F.lit(10.0), (against - F.col("rating")) / SCALE))
    gains = known.select("account_id", "next_day", "rating", (F.col("place") - expected).alias("gain")).groupBy("account_id")
    return gains.agg((F.first("rating") + STEP * F.sum("gain")).alias("rating"), F.first("next_day").alias("next_day"))


def _states(spark: SparkSession, table_dir: str, paths: list[str]) -> DataFrame:
    """Stored ratings under some of the table's folders."""
    base = os.path.join(table_dir, "states")
    if not paths:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).option("basePath", base).parquet(*(os.path.join(base, p) for p in paths))


def ratings_after(spark: SparkSession, table_dir: str, day: date | None = None) -> DataFrame:
    """The stored ratings as they stood after ``day``, or after the last rated one; empty before the first."""
    states = [state for d, state in loaded_days(spark, table_dir).items() if day is None or d <= day]
    return _states(spark, table_dir, states).groupBy("account_id").agg(F.max_by("rating", "day").alias("rating"))


def rate_new_days(rows: DataFrame, table_dir: str) -> list[date]:
    """Rate every day of ``rows`` after the last one that the table has, in order; returns these days.

    The state of a day holds the accounts with rows on that day only, filed under
    the next day that each has rows on.  A day thus reads just the ratings it
    needs, and all days together store no more ratings than there are rows.
    """
    spark = rows.sparkSession
    rated = loaded_days(spark, table_dir)
    if rated:
        rows = rows.where(F.col("day") > F.lit(max(rated)))
    days = sorted(r.day for r in rows.select("day").distinct().collect())
    if not days:
        return []
    later = Window.partitionBy("account_id").orderBy(-F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    run = uuid.uuid4().hex[:12]
    rows = rows.select("day", "account_id", "matchId", "place", F.min("day").over(later).alias("next_day"))
    rows = write_table(rows.repartition("day", F.pmod(F.xxhash64("matchId"), F.lit(8))), os.path.join(table_dir, f"rows-{run}"), ("day",))
    waiting: dict[str, list[str]] = {}  # the folders of ratings that a day needs

    def store(ratings: DataFrame, state: str) -> None:
        path = os.path.join(table_dir, "states", state)
        ratings.hint("rebalance", F.col("next_day")).write.partitionBy("next_day").parquet(path)
        for name in names_in(spark, path):
            waiting.setdefault(name, []).append(f"{state}/{name}")

    if rated:
        first = rows.groupBy("account_id").agg(F.min("day").alias("next_day"))
        store(ratings_after(spark, table_dir).join(first, "account_id").withColumn("day", F.lit(max(rated))), f"state=before-{run}")
    for day in days:
        ratings = _states(spark, table_dir, waiting.pop(f"next_day={day}", [])).select("account_id", "rating")
        state = f"state={run}-{day}"
        store(after_day(ratings, rows.where(F.col("day") == F.lit(day))).withColumn("day", F.lit(day)), state)
        add_day(spark, table_dir, day, state)
    return days


def account_ratings(export: DataFrame, folder: str) -> DataFrame:
    """Every rated account with its rating after the last day and its number of matches; all daily states stay in ``folder``/ratings."""
    rows = write_table(rated_rows(export), os.path.join(folder, "rows"))
    rate_new_days(rows, os.path.join(folder, "ratings"))
    played = rows.groupBy("account_id").agg(F.count_distinct("matchId").alias("matches"))
    return ratings_after(export.sparkSession, os.path.join(folder, "ratings")).join(played, "account_id")
