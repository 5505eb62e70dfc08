"""A typed stats table that can be read as it stood after any day of loading.

Each load writes the rows of all days that are not in the table yet, in one
Spark job, to a folder of their own.  Then it adds the days to the table one by
one, oldest first.  A day is added by creating an empty file that names the day
and the folder, which either happens or does not.  A load that is stopped at any
point therefore leaves the table as of the last day it added, and running it
again continues there.  Days that the table has are never loaded again, and no
file is ever changed or removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions import parse_stat, utc_day
from dropzone.operators import latest_per_key
from dropzone.plans.sqltext import sql_float, sql_int

COLUMNS = ("Id", "matchId", "account_id", "kills", "damageDealt", "winPlacePerc", "loadedAt")
MONTH_ENDS = (date(2026, 3, 31), date(2026, 4, 30), date(2026, 5, 31))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, which may not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def loaded_days(spark: SparkSession, table_dir: str) -> dict[date, str]:
    """Every day that the table has, and the folder of the load that added it."""
    names = names_in(spark, os.path.join(table_dir, "days"))
    # Should two loads ever add the same day at once, both hold the same rows, and one counts.
    return {date.fromisoformat(day): load for day, _, load in (name.partition("_") for name in reversed(names))}


def load_new_days(export: DataFrame, table_dir: str) -> list[date]:
    """Add every day of ``loadedAt`` that the table lacks; returns the days added.

    Of rows with the same ``Id`` a day keeps the newest.  Stats are typed, and
    unreadable ones are null.
    """
    spark = export.sparkSession
    rows = export.select(*COLUMNS).withColumn("load_day", utc_day("loadedAt"))
    if known := list(loaded_days(spark, table_dir)):
        rows = rows.where(~F.col("load_day").isin(known))
    newest = latest_per_key(rows, ["Id", "load_day"], "loadedAt")
    typed = newest.select(*(parse_stat(c).alias(c) if c in ("kills", "damageDealt", "winPlacePerc") else c for c in COLUMNS), "load_day")
    load = f"load-{uuid.uuid4().hex[:12]}"
    path = os.path.join(table_dir, load)
    typed.repartition("load_day", F.pmod(F.hash("Id"), F.lit(8))).write.partitionBy("load_day").parquet(path)
    days = sorted(date.fromisoformat(n.removeprefix("load_day=")) for n in names_in(spark, path) if n.startswith("load_day="))
    for day in days:
        add_day(spark, table_dir, day, load)
    return days


def add_day(spark: SparkSession, table_dir: str, day: date, load: str) -> None:
    """Make a day that ``load`` has written part of the table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "days", f"{day.isoformat()}_{load}"))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path)


def states_as_of(spark: SparkSession, table_dir: str, days: Iterable[date]) -> DataFrame:
    """The table as it stood after each of the days, with the day as ``as_of``.

    A state has one row per ``Id`` delivered until then, in its newest version.
    All states come from one pass: a version belongs to those from its own load
    day until the day before its successor's.
    """
    wanted = sorted(set(days))
    paths = [os.path.join(table_dir, load, f"load_day={day.isoformat()}") for day, load in loaded_days(spark, table_dir).items() if wanted and day <= wanted[-1]]
    if not paths:
        raise ValueError(f"{table_dir} has no day until {max(wanted, default=None)}")
    versions = spark.read.parquet(*paths).withColumn("from", utc_day("loadedAt"))
    replaced = F.lead("from").over(Window.partitionBy("Id").orderBy("from"))
    states = F.filter(F.array(*(F.lit(d) for d in wanted)), lambda d: (d >= F.col("from")) & (F.col("until").isNull() | (d < F.col("until"))))
    return versions.withColumn("until", replaced).select(F.explode(states).alias("as_of"), *COLUMNS)


STATS_AS_OF_SQL = f"""
WITH d AS (SELECT unnest([{", ".join(f"DATE '{d}'" for d in MONTH_ENDS)}]) AS as_of),
v AS (SELECT *, row_number() OVER (PARTITION BY as_of, Id ORDER BY loadedAt DESC) AS rn
      FROM d JOIN match_stats ON CAST(loadedAt AT TIME ZONE 'UTC' AS DATE) <= as_of)
SELECT as_of, Id, matchId, account_id, {sql_int('kills')} AS kills, {sql_float('damageDealt')} AS damageDealt, {sql_float('winPlacePerc')} AS winPlacePerc, loadedAt
FROM v WHERE rn = 1
"""
