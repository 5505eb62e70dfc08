"""Data-quality and whole-table profiles of the stats export.

Profiles of every stat (one result row per column) unpivot the stat text
first and parse afterwards, one compact expression per value, then aggregate
grouped by column with map-side partial aggregation: one scan, and a shuffle
of one row per column and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions import (
    ANALYSIS_COLUMNS,
    FLOAT_STATS,
    NUMERIC_STATS,
    lenient_float,
    lenient_int,
    parse_stat,
    parse_stats,
    stat_kind,
    utc_day,
)
from dropzone.operators import column_summaries, finite
from dropzone.sources import EXPORT_COLUMNS
from dropzone.plans.sqltext import sql_finite, sql_float, sql_int, sql_p99


def parsed_long(export: DataFrame, columns: list[str], *keep: str) -> DataFrame:
    """One row per (row, stat): ``column``, the stat's text ``t`` and its parsed value ``v`` (double).

    Parsing after the unpivot evaluates one compact expression per value
    instead of one inlined parser per column, which keeps the generated code
    small enough for the JIT.
    """
    text = export.select(*keep, *columns).unpivot(list(keep), columns, "column", "t")
    is_int = F.col("column").isin([c for c in columns if stat_kind(c) == "int"])
    v = F.when(is_int, lenient_int("t").cast("double")).otherwise(lenient_float("t").cast("double"))
    return text.select(*keep, "column", "t", v.alias("v"))


def row_count(export: DataFrame) -> DataFrame:
    """Every delivered row, repeats and rows with NULLs included."""
    return export.agg(F.count(F.lit(1)).alias("n"))


def header_text(export: DataFrame) -> DataFrame:
    """The export exactly as delivered: stat columns stay text, times stay timestamps."""
    return export.select(*EXPORT_COLUMNS)


def kills_parse(export: DataFrame) -> DataFrame:
    """Kills text of every row next to its lenient integer parse."""
    return export.select("Id", "loadedAt", F.col("kills").alias("kills_text"), lenient_int("kills").alias("kills"))


def walk_parse(export: DataFrame) -> DataFrame:
    """Walking-distance text of every row next to its 32-bit float parse."""
    return export.select(
        "Id", "loadedAt", F.col("walkDistance").alias("walk_text"), lenient_float("walkDistance").alias("walkDistance")
    )


def analysis_columns(export: DataFrame) -> DataFrame:
    """Id and the eight parsed columns the chart analyses read, for every row."""
    return parse_stats(export.select("Id", *ANALYSIS_COLUMNS), ANALYSIS_COLUMNS)


def metric_summary_all(export: DataFrame) -> DataFrame:
    """NULL count, mean, exact p99 and maximum of every numeric stat, as doubles.

    The parsed columns are kept side by side for all passes.
    """
    s = column_summaries(parse_stats(export.select(*NUMERIC_STATS)), NUMERIC_STATS, value_type="double")
    return s.select(F.col("metric").alias("column"), (F.col("rows") - F.col("n")).cast("long").alias("n_null"), "mean", "p99", "max")


def stats_quality_report(export: DataFrame) -> DataFrame:
    """Per numeric stat: missing text, unreadable text, NaN/Infinity values and negative values."""
    long = parsed_long(export, NUMERIC_STATS)
    is_float = F.col("column").isin(FLOAT_STATS)
    counts = long.groupBy("column").agg(
        F.count_if(F.col("t").isNull()).alias("n_null"),
        F.count_if(F.col("t").isNotNull() & F.col("v").isNull()).alias("n_bad"),
        F.count_if(is_float & F.col("v").isNotNull() & ~finite("v")).alias("n_nonfinite"),
        F.count_if(F.col("v") < 0).alias("n_negative"),
    )
    return counts.select("column", "n_null", "n_bad", "n_nonfinite", "n_negative")


def feature_placement_correlation(export: DataFrame) -> DataFrame:
    """Pearson correlation of every other numeric stat with placement over rows where both are finite."""
    features = [c for c in NUMERIC_STATS if c != "winPlacePerc"]
    with_y = export.select(*features, lenient_float("winPlacePerc").cast("double").alias("_y"))
    long = parsed_long(with_y, features, "_y")
    both = finite("v") & finite("_y")
    xs, ys = F.when(both, F.col("v")), F.when(both, F.col("_y"))
    stats = long.groupBy("column").agg(
        F.count_if(both).alias("n"), F.corr(xs, ys).alias("r"), F.var_pop(xs).alias("vx"), F.var_pop(ys).alias("vy")
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("column", "n", F.when(ok, F.col("r")).alias("r"))


def winner_profile(export: DataFrame) -> DataFrame:
    """Mean kills, damage, walking, heals and boosts of winners (placement 1) against everyone else."""
    y = lenient_float("winPlacePerc")
    group = F.when(y == 1, "winner").when(finite(y), "other")
    metrics = ["kills", "damageDealt", "walkDistance", "heals", "boosts"]
    rows = export.select(group.alias("group"), *[parse_stat(m).cast("double").alias(m) for m in metrics])
    return rows.where(F.col("group").isNotNull()).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.when(finite(m), F.col(m))).alias(m) for m in metrics]
    )


def duplicate_row_report(export: DataFrame) -> DataFrame:
    """Every Id delivered more than once: copies, distinct load times, and whether all copies are identical.

    Copies are compared through two independent 64-bit fingerprints of the whole
    row (with explicit NULL markers), so only ids and fingerprints are shuffled,
    never the rows themselves.  Two different copies collide in both only with
    probability about 2**-128.
    """
    cols = [F.col(c) for c in EXPORT_COLUMNS]
    nulls = [c.isNull() for c in cols]
    h1 = F.xxhash64(F.lit("row-a"), *cols, *nulls)
    h2 = F.xxhash64(F.lit("row-b"), *reversed(cols), *nulls)
    per_id = export.groupBy("Id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("loadedAt").alias("versions"),
        F.min(h1).alias("_a1"), F.max(h1).alias("_b1"), F.min(h2).alias("_a2"), F.max(h2).alias("_b2"),
    )
    return per_id.where(F.col("copies") >= 2).select(
        "Id", "copies", "versions", ((F.col("_a1") == F.col("_b1")) & (F.col("_a2") == F.col("_b2"))).alias("identical")
    )


def late_row_report(export: DataFrame) -> DataFrame:
    """Per UTC match-end day: rows, rows loaded more than an hour after the end, and the largest delay in hours."""
    delay_us = F.unix_micros("loadedAt") - F.unix_micros("endedAt")
    return export.groupBy(utc_day("endedAt").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(3_600_000_000)).alias("late"),
        F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


ROW_COUNT_SQL = "SELECT count(*) AS n FROM match_stats"

HEADER_TEXT_SQL = "SELECT * FROM match_stats"

KILLS_PARSE_SQL = f"SELECT Id, loadedAt, kills AS kills_text, {sql_int('kills')} AS kills FROM match_stats"

WALK_PARSE_SQL = f"SELECT Id, loadedAt, walkDistance AS walk_text, {sql_float('walkDistance')} AS walkDistance FROM match_stats"

ANALYSIS_COLUMNS_SQL = (
    "SELECT Id, "
    + ", ".join(f"{sql_float(c) if c in FLOAT_STATS else sql_int(c)} AS {c}" for c in ANALYSIS_COLUMNS)
    + " FROM match_stats"
)


def _parsed_sql(c: str) -> str:
    return sql_float(c) if c in FLOAT_STATS else sql_int(c)


METRIC_SUMMARY_ALL_SQL = (
    "WITH p AS (SELECT "
    + ", ".join(f"CAST({_parsed_sql(c)} AS DOUBLE) AS {c}" for c in NUMERIC_STATS)
    + " FROM match_stats)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column, count(*) - count({c}) AS n_null, avg({c}) AS mean, "
        f"CAST({sql_p99('p', c)} AS DOUBLE) AS p99, max({c}) AS max FROM p"
        for c in NUMERIC_STATS
    )
)

STATS_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_parsed_sql(c)} IS NULL) AS n_bad, "
    + (
        f"count(*) FILTER (WHERE {_parsed_sql(c)} IS NOT NULL AND NOT {sql_finite(_parsed_sql(c))}) AS n_nonfinite, "
        if c in FLOAT_STATS
        else "CAST(0 AS BIGINT) AS n_nonfinite, "
    )
    + f"count(*) FILTER (WHERE {_parsed_sql(c)} < 0) AS n_negative FROM match_stats"
    for c in NUMERIC_STATS
)

FEATURE_PLACEMENT_CORRELATION_SQL = (
    "WITH p AS (SELECT "
    + ", ".join(f"CAST({_parsed_sql(c)} AS DOUBLE) AS {c}" for c in NUMERIC_STATS)
    + " FROM match_stats)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column, count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop({c}) > 0 AND var_pop(winPlacePerc) > 0 "
        f"THEN corr({c}, winPlacePerc) END AS r FROM p WHERE {sql_finite(c)} AND {sql_finite('winPlacePerc')}"
        for c in NUMERIC_STATS
        if c != "winPlacePerc"
    )
)

WINNER_PROFILE_SQL = (
    "WITH p AS (SELECT CAST("
    + sql_float("winPlacePerc")
    + " AS DOUBLE) AS y, "
    + ", ".join(f"CAST({_parsed_sql(m)} AS DOUBLE) AS {m}" for m in ["kills", "damageDealt", "walkDistance", "heals", "boosts"])
    + " FROM match_stats), g AS (SELECT CASE WHEN y = 1 THEN 'winner' WHEN "
    + sql_finite("y")
    + " THEN 'other' END AS \"group\", * FROM p)\n"
    + 'SELECT "group", count(*) AS n, '
    + ", ".join(
        f"avg({m}) FILTER (WHERE {sql_finite(m)}) AS {m}" for m in ["kills", "damageDealt", "walkDistance", "heals", "boosts"]
    )
    + ' FROM g WHERE "group" IS NOT NULL GROUP BY 1'
)

DUPLICATE_ROW_REPORT_SQL = """
SELECT Id, count(*) AS copies, count(DISTINCT loadedAt) AS versions,
       count(DISTINCT to_json(match_stats)) = 1 AS identical
FROM match_stats GROUP BY Id HAVING count(*) >= 2
"""

LATE_ROW_REPORT_SQL = """
SELECT CAST(endedAt AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loadedAt) - epoch_us(endedAt) > 3600000000) AS late,
       max((epoch_us(loadedAt) - epoch_us(endedAt)) / 3600000000.0) AS max_delay_hours
FROM match_stats GROUP BY 1
"""

PREVIEW_SQL = "SELECT * FROM match_stats ORDER BY Id, loadedAt LIMIT 5"
