"""Loading the export into typed tables: full load with quarantine, and daily upserts.

``stats_load`` keeps the current version of every row (latest ``loadedAt`` per
``Id``), types every stat, sends rows with unreadable or non-finite stats to a
quarantine table that names the failing columns, and writes the typed table
partitioned by the UTC day the match ended.

``upsert_batch`` merges one day of arriving rows into a persistent table that
is kept log-structured: every delivery is an immutable folder under its load
day, and the table's state is the merge of all deliveries, newest version per
``Id`` with the count of distinct delivered versions.  Repeated deliveries
therefore change nothing, and no file is ever rewritten or removed.
``compact`` materialises the merged state into a new folder.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.functions import FLOAT_STATS, NUMERIC_STATS, normalise_label, parse_stat, utc_day
from dropzone.operators import finite, latest_per_key
from dropzone.plans.output import shared_root, write_table
from dropzone.sources import EXPORT_COLUMNS


FILES_PER_DAY = 8


def latest_versions(df: DataFrame, key: str = "Id", order: str = "loadedAt") -> DataFrame:
    """Newest row per key, ties broken by a fingerprint of the whole row so reruns pick the same one."""
    return latest_per_key(df, [key], order)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def failing_columns(prefix: str = "") -> object:
    """Array of the stat names whose text is present but unreadable, NaN or infinite."""
    flags = []
    for c in NUMERIC_STATS:
        text = F.col(prefix + c)
        parsed = parse_stat(c, text)
        bad = text.isNotNull() & (parsed.isNull() | (~finite(parsed) if c in FLOAT_STATS else F.lit(False)))
        flags.append(F.when(bad, F.lit(c)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def typed_columns() -> list:
    """Export columns in order, stats typed and the queue label normalised."""
    out = []
    for c in EXPORT_COLUMNS:
        if c in NUMERIC_STATS:
            out.append(parse_stat(c).alias(c))
        elif c == "matchType":
            out.append(normalise_label("matchType").alias("matchType"))
        else:
            out.append(F.col(c))
    return out


def stats_load(export: DataFrame, out_dir: str) -> DataFrame:
    """Typed current rows (quarantined rows left out), written partitioned by match-end day.

    Every run writes a new folder under ``out_dir`` with the tables ``typed``
    (partition column ``ended_day``) and ``quarantine`` (raw text plus
    ``failing_columns``), and returns the typed table read back.
    """
    out_dir = os.path.join(out_dir, f"load-{uuid.uuid4().hex[:12]}")
    shared_root(export.sparkSession)
    current = latest_versions(export.select(*EXPORT_COLUMNS)).withColumn("failing_columns", failing_columns())
    current = current.checkpoint()
    bad = current.where(F.size("failing_columns") > 0)
    good = current.where(F.size("failing_columns") == 0)
    write_table(bad, os.path.join(out_dir, "quarantine"))
    typed = good.select(*typed_columns(), utc_day("endedAt").alias("ended_day"))
    # A day's rows go to a few files, however many tasks hold them and however large the day is.
    typed = typed.repartition("ended_day", F.pmod(F.hash("Id"), F.lit(FILES_PER_DAY)))
    written = write_table(typed, os.path.join(out_dir, "typed"), partition_by=("ended_day",))
    return written.select(*EXPORT_COLUMNS)


UPSERT_COLUMNS = ["Id", "matchId", "account_id", "kills", "damageDealt", "winPlacePerc", "loadedAt"]


def _batch_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "Id", "matchId", "account_id",
        parse_stat("kills").alias("kills"), parse_stat("damageDealt").alias("damageDealt"),
        parse_stat("winPlacePerc").alias("winPlacePerc"), "loadedAt",
    )


def upsert_batch(spark: SparkSession, table_dir: str, rows: DataFrame, load_day: str) -> None:
    """Merge arriving export rows of one load day into the table at ``table_dir``.

    A day may come in any number of deliveries.  One that is sent again changes
    nothing, as the state has one row per ``Id`` and counts distinct versions;
    for the same reason whatever a failed delivery left behind does no harm.
    """
    _batch_rows(rows).write.parquet(os.path.join(table_dir, f"load_day={load_day}", f"delivery={uuid.uuid4().hex}"))


def table_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merged state of an upsert table: newest version per Id and the number of distinct versions."""
    log = spark.read.parquet(table_dir)
    versions = log.groupBy("Id").agg(F.count_distinct("loadedAt").alias("versions"))
    newest = latest_versions(log.select(*UPSERT_COLUMNS))
    return newest.join(versions, on="Id").select(*UPSERT_COLUMNS, "versions")


def replay_daily_batches(export: DataFrame, table_dir: str, work_dir: str, parallel_days: int = 4) -> DataFrame:
    """Merge a delivered history into ``table_dir`` with one merge per loadedAt day.

    The history is first staged once by load day (so each batch reads only its
    own partition).  Each day's merge writes its own immutable batch and the
    state is resolved on read, so the result does not depend on merge order;
    up to ``parallel_days`` days are submitted to Spark at once, oldest first.
    Returns the merged state.
    """
    spark = export.sparkSession
    staged_dir = os.path.join(work_dir, "staged")
    export.select(*UPSERT_COLUMNS).withColumn("_day", utc_day("loadedAt")).write.mode("errorifexists").partitionBy("_day").parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    days = sorted(r["_day"] for r in staged.select("_day").distinct().collect())

    def merge(day) -> None:
        upsert_batch(spark, table_dir, staged.where(F.col("_day") == F.lit(day)).drop("_day"), day.isoformat())

    with ThreadPoolExecutor(max_workers=max(1, parallel_days)) as pool:
        list(pool.map(merge, days))
    return table_state(spark, table_dir)


def compact(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the merged state of an upsert table to a new folder and return it."""
    return write_table(table_state(spark, table_dir), out_dir)


def _stats_load_sql() -> str:
    from dropzone.plans.sqltext import sql_finite, sql_float, sql_int

    cur = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1)"
    bad = " OR ".join(
        f"({c} IS NOT NULL AND NOT coalesce({sql_finite(sql_float(c))}, FALSE))" if c in FLOAT_STATS
        else f"({c} IS NOT NULL AND {sql_int(c)} IS NULL)"
        for c in NUMERIC_STATS
    )
    cols = ", ".join(
        (f"{sql_float(c)} AS {c}" if c in FLOAT_STATS else f"{sql_int(c)} AS {c}") if c in NUMERIC_STATS
        else ("lower(trim(matchType)) AS matchType" if c == "matchType" else c)
        for c in EXPORT_COLUMNS
    )
    return f"SELECT {cols} FROM {cur} WHERE NOT ({bad})"


STATS_LOAD_SQL = _stats_load_sql()

STATS_UPSERT_SQL = """
WITH p AS (SELECT Id, matchId, account_id, kills, damageDealt, winPlacePerc, loadedAt FROM match_stats),
v AS (SELECT Id, count(DISTINCT loadedAt) AS versions FROM match_stats GROUP BY Id),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM p) WHERE rn = 1)
SELECT n.Id, n.matchId, n.account_id, {kills} AS kills, {damage} AS damageDealt, {place} AS winPlacePerc, n.loadedAt,
       v.versions
FROM n JOIN v ON n.Id = v.Id
"""


def _fill_upsert_sql() -> str:
    from dropzone.plans.sqltext import sql_float, sql_int

    return STATS_UPSERT_SQL.format(kills=sql_int("n.kills"), damage=sql_float("n.damageDealt"), place=sql_float("n.winPlacePerc"))


STATS_UPSERT_SQL = _fill_upsert_sql()
