"""Kill analyses: how kills are distributed, summarised, pooled and ranked.

Every function takes the stats export as delivered (stats as text) and
returns a small result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, lenient_int, mode_label, top_code
from dropzone.operators import column_summaries, current_rows, quantile_cutoffs
from dropzone.operators.cache import reused
from dropzone.operators.quantiles import discrete_quantiles, discrete_rank
from dropzone.plans.sqltext import sql_float, sql_int, sql_p99

PLACEHOLDER_ACCOUNT = "acct-00000000000000"


def _kills(export: DataFrame) -> DataFrame:
    return export.select(lenient_int("kills").alias("kills"))


def kill_summary(export: DataFrame) -> DataFrame:
    """Mean, exact p99 and maximum of kills over every delivered row (one row, metric 'kills')."""
    s = column_summaries(_kills(export), ["kills"])
    return s.select("metric", "mean", F.col("p99").cast("int"), F.col("max").cast("int"))


def kill_value_counts(export: DataFrame) -> DataFrame:
    """Rows per distinct parsed kill count, NULL kills as their own row."""
    return _kills(export).groupBy("kills").agg(F.count(F.lit(1)).alias("n"))


def kill_distribution(export: DataFrame) -> DataFrame:
    """Rows per kill count with counts above the exact p99 pooled into one ``<p99+1>+`` bucket."""
    parsed = export.select(lenient_int("kills").alias("kills"))
    cutoff = F.lit(quantile_cutoffs(parsed, ["kills"])["kills"])
    k = F.col("kills")
    sort_key = F.when(k > cutoff, cutoff + 1).otherwise(k)
    return parsed.groupBy(top_code(k, cutoff).alias("bucket"), sort_key.cast("int").alias("sort_key")).agg(F.count(F.lit(1)).alias("n"))


def kill_top_code(export: DataFrame) -> DataFrame:
    """Every row with its kill label: the count as text up to the p99, ``<p99+1>+`` above it."""
    parsed = export.select("Id", "loadedAt", lenient_int("kills").alias("kills"))
    cutoff = F.lit(quantile_cutoffs(parsed, ["kills"])["kills"])
    return parsed.select("Id", "loadedAt", "kills", top_code(F.col("kills"), cutoff).alias("label"))


def zero_kill_count(export: DataFrame) -> DataFrame:
    """Rows with zero kills, rows whose kills cannot be read, and all rows."""
    k = lenient_int("kills")
    return export.agg(
        F.count_if(k == 0).alias("n_zero"),
        F.count_if(k.isNull()).alias("n_null"),
        F.count(F.lit(1)).alias("n_total"),
    )


def zero_kill_filter(export: DataFrame) -> DataFrame:
    """Rows whose parsed kill count is zero, with their parsed damage."""
    return export.where(lenient_int("kills") == 0).select("Id", "loadedAt", lenient_float("damageDealt").alias("damageDealt"))


def kill_quantiles_by_mode(export: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of kills per game mode."""
    parsed = export.select(mode_label(lenient_int("numGroups")).alias("mode"), lenient_int("kills").alias("kills"))
    kept = parsed.where(F.col("mode").isNotNull())
    with reused(kept) as values:
        return discrete_quantiles(values, "kills", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], keys=["mode"])


def top_killers(export: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` named accounts with the most kills over current rows (ties by account id).

    Kills are summed with map-side partial aggregation, so the placeholder or
    any other hot account never concentrates raw rows; the ranking is a
    distributed top-k over one row per account.
    """
    cur = current_rows(export.select("Id", "loadedAt", "account_id", "kills"))
    named = cur.where(F.col("account_id").isNotNull() & (F.col("account_id") != PLACEHOLDER_ACCOUNT))
    totals = named.groupBy("account_id").agg(F.coalesce(F.sum(lenient_int("kills")), F.lit(0)).cast("long").alias("kills"))
    top = totals.orderBy(F.col("kills").desc(), F.col("account_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("kills").desc(), F.col("account_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "account_id", "kills")


_K = sql_int("kills")

KILL_SUMMARY_SQL = f"""
WITH p AS (SELECT {_K} AS kills FROM match_stats)
SELECT 'kills' AS metric, avg(kills) AS mean, CAST({sql_p99('p', 'kills')} AS INTEGER) AS p99, max(kills) AS max FROM p
"""

KILL_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT {_K} AS kills FROM match_stats), c AS (SELECT {sql_p99('p', 'kills')} AS cut)
SELECT CASE WHEN kills > cut THEN CAST(cut + 1 AS VARCHAR) || '+' ELSE CAST(kills AS VARCHAR) END AS bucket,
       CAST(CASE WHEN kills > cut THEN cut + 1 ELSE kills END AS INTEGER) AS sort_key,
       count(*) AS n
FROM p, c GROUP BY 1, 2
"""

KILL_VALUE_COUNTS_SQL = f"SELECT {_K} AS kills, count(*) AS n FROM match_stats GROUP BY 1"

KILL_TOP_CODE_SQL = f"""
WITH p AS (SELECT Id, loadedAt, {_K} AS kills FROM match_stats), c AS (SELECT {sql_p99('p', 'kills')} AS cut)
SELECT Id, loadedAt, kills,
       CASE WHEN kills > cut THEN CAST(cut + 1 AS VARCHAR) || '+' ELSE CAST(kills AS VARCHAR) END AS label
FROM p, c
"""

ZERO_KILL_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {_K} = 0) AS n_zero, count(*) FILTER (WHERE {_K} IS NULL) AS n_null, count(*) AS n_total
FROM match_stats
"""

TOP_KILLERS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1),
t AS (
  SELECT account_id, CAST(coalesce(sum({_K}), 0) AS BIGINT) AS kills FROM cur
  WHERE account_id IS NOT NULL AND account_id <> '{PLACEHOLDER_ACCOUNT}' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY kills DESC, account_id) AS INTEGER) AS rank, account_id, kills
FROM t ORDER BY kills DESC, account_id LIMIT 100
"""

ZERO_KILL_FILTER_SQL = f"""
SELECT Id, loadedAt, {sql_float('damageDealt')} AS damageDealt FROM match_stats WHERE {_K} = 0
"""
