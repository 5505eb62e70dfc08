"""Readers for the stats export and its companion tables.

The export arrives with every stat as text.  It can be read from Parquet (the
shape the tables are stored in) or from CSV with a header, in which case every
column is read as text exactly as delivered and only the two timestamps are
typed.  Readers never infer schemas, so a column name binds by name, not by
position, and nothing scans the data to plan a read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions.parse import NUMERIC_STATS

ID_COLUMNS = ["Id", "groupId", "matchId", "account_id"]
TIME_COLUMNS = ["endedAt", "loadedAt"]

# Column order of the export: ids, stats (matchType sits among them), then times.
EXPORT_COLUMNS = (
    ID_COLUMNS
    + NUMERIC_STATS[:12]
    + ["matchType"]
    + NUMERIC_STATS[12:]
    + TIME_COLUMNS
)

EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c in TIME_COLUMNS else T.StringType(), True) for c in EXPORT_COLUMNS]
)

# Quotes are doubled as usual; a quoted empty field is empty text, an unquoted one NULL.
CSV_FORM = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

# What the reader takes an unquoted empty field for, so that it differs from empty text; never written.
UNQUOTED_EMPTY = "\0"

CSV_FILE_ROWS = 1_000_000  # so that one task can read a file as a whole

FEW_SPLITS = 8  # about a gigabyte with the default split size

COMPANION_TABLES = ("matches", "accounts", "kill_feed", "weapons")


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Distribute a scan round-robin when it yields fewer splits than the cluster has cores.

    A table stored as one large row group is scanned by one task, which leaves
    the rest of the cluster idle for every stage before the first shuffle.
    Only scans of a few splits are dealt out, so this never shuffles a large
    table, however many cores the cluster has.  Catalyst prunes unused columns
    below the exchange; round-robin placement stays even however many rows
    share a key.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API (Spark Connect) leave placement to the server
        return df
    return df.repartition(cores) if splits <= min(FEW_SPLITS, cores // 2) else df


def read_table(spark: SparkSession, root: str, name: str, balance: bool = False) -> DataFrame:
    """Read one named Parquet table from ``root``; with ``balance``, spread a scan with too few splits."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if balance else df


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """The stats export as delivered, stats as text and times typed: ``match_stats`` of a folder of tables, or a headered CSV file."""
    if root.endswith(".csv"):
        return read_export_csv(spark, root)
    return read_table(spark, root, "match_stats", balance=True)


def read_export_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read an export CSV with a header; every column stays text except the timestamps.

    Columns are matched by header name, so files with extra or reordered
    columns still load; missing export columns come back as NULL text.
    With ``line_breaks``, quoted values may hold some; each file is then read
    by a single task.
    """
    raw = spark.read.options(**CSV_FORM, nullValue=UNQUOTED_EMPTY, multiLine=line_breaks).csv(path)
    present = set(raw.columns)
    cols = []
    for c in EXPORT_COLUMNS:
        src = F.col(f"`{c}`") if c in present else F.lit(None).cast("string")
        cols.append(src.try_cast("timestamp").alias(c) if c in TIME_COLUMNS else src.alias(c))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in EXPORT_COLUMNS]
    return raw.select(*cols, *extra)


def write_export_csv(df: DataFrame, path: str) -> None:
    """Write an export DataFrame as headered CSV; reading it back gives the same text, padding and empty text included."""
    times = {c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") for c in TIME_COLUMNS if c in df.columns}
    df.withColumns(times).write.options(**CSV_FORM, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def schema_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column as read: 1-based position, name, Spark type name, nullability.

    Built from the DataFrame's schema alone; no data is scanned.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def ordered_preview(df: DataFrame, n: int = 5, order_by: tuple[str, ...] = ("Id", "loadedAt")) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a distributed top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
