"""Game-mode analyses: team-count modes, queue labels, their shares and placement curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions import MODES, lenient_float, lenient_int, mode_label, normalise_label, percent_of_total
from dropzone.operators import current_rows, group_mean_bootstrap, group_mean_ci
from dropzone.plans.sqltext import sql_float, sql_int, sql_mode


def _mode():
    return mode_label(lenient_int("numGroups"))


def mode_share(export: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per mode; always solo, duo and squad.

    One scan: a single global aggregate counts every mode and the total, so rows
    without a mode stay in the denominator.  pct is NULL for an empty table.
    """
    mode = _mode()
    counts = export.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(mode == m).alias(m) for m in MODES]
    )
    stacked = counts.select(
        "_total", F.inline(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("n")) for m in MODES]))
    )
    return stacked.select("mode", F.col("n").cast("long"), percent_of_total("n", "_total").alias("pct"))


def mode_kill_placement_curve(export: DataFrame) -> DataFrame:
    """Mean placement per (mode, kill count) with normal 95% intervals; kills neither trimmed nor pooled."""
    rows = export.select(
        _mode().alias("mode"), lenient_int("kills").alias("kills"), lenient_float("winPlacePerc").alias("winPlacePerc")
    )
    return group_mean_ci(rows, ["mode", "kills"], "winPlacePerc").select(
        "mode", F.col("kills").cast("int"), F.col("n").cast("long"), "mean", "ci_lo", "ci_hi"
    )


def mode_band_label(export: DataFrame) -> DataFrame:
    """Every row with its parsed team count and mode label."""
    ng = lenient_int("numGroups")
    return export.select("Id", "loadedAt", ng.alias("numGroups"), mode_label(ng).alias("mode"))


def duo_band_rows(export: DataFrame) -> DataFrame:
    """Rows whose team count is above 25 and at most 50 (the duo band)."""
    ng = lenient_int("numGroups")
    return export.where((ng > 25) & (ng <= 50)).select(
        "Id", "loadedAt", ng.alias("numGroups"), lenient_int("kills").alias("kills"),
        lenient_float("winPlacePerc").alias("winPlacePerc"),
    )


def mode_placement_bootstrap(export: DataFrame, n_boot: int = 1000, seed: int = 0) -> DataFrame:
    """Mean placement per mode with a seeded Poisson-bootstrap 95% interval."""
    rows = export.select(_mode().alias("mode"), lenient_float("winPlacePerc").alias("winPlacePerc"))
    return group_mean_bootstrap(rows, ["mode"], "winPlacePerc", n_boot=n_boot, seed=seed)


def _share(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add pct = 100 * n / total over a small per-group count table."""
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(*keys, F.col("n").cast("long"), percent_of_total(F.col("n"), total).alias("pct"))


def match_type_share(export: DataFrame) -> DataFrame:
    """Rows and percentage per normalised queue label (NULL as its own label)."""
    counts = export.groupBy(normalise_label("matchType").alias("matchType")).agg(F.count(F.lit(1)).alias("n"))
    # Labels are free text, so the total comes from the rows instead of gathering all labels in one task.
    return counts.select("matchType", "n", percent_of_total(F.col("n"), F.lit(export.count())).alias("pct"))


def mode_vs_match_type(export: DataFrame) -> DataFrame:
    """Rows per (normalised queue label, team-count mode) pair that occurs."""
    return export.groupBy(normalise_label("matchType").alias("matchType"), _mode().alias("mode")).agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_accounts_approx(export: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per normalised queue label (HyperLogLog++, relative error ``rsd``)."""
    return export.groupBy(normalise_label("matchType").alias("matchType")).agg(
        F.approx_count_distinct("account_id", rsd).cast("long").alias("accounts")
    )


def region_mode_share(export: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of current rows per (home region, mode).

    Rows are first counted per (account, mode) with map-side partial
    aggregation, so the shared placeholder account or any hot account is
    collapsed before the join with the account table; the join then sees one
    row per account and mode.
    """
    cur = current_rows(export.select("Id", "loadedAt", "account_id", "numGroups"))
    per_account = cur.groupBy("account_id", _mode().alias("mode")).agg(F.count(F.lit(1)).alias("n"))
    regions = accounts.select("account_id", "region")
    joined = per_account.join(regions, on="account_id", how="left")
    counts = joined.groupBy("region", "mode").agg(F.sum("n").alias("n"))
    return _share(counts, ["region", "mode"])


_M = sql_mode(sql_int("numGroups"))
_Y = sql_float("winPlacePerc")

MODE_SHARE_SQL = f"""
WITH t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE {_M} = 'solo') AS solo, count(*) FILTER (WHERE {_M} = 'duo') AS duo,
  count(*) FILTER (WHERE {_M} = 'squad') AS squad FROM match_stats)
SELECT 'solo' AS mode, solo AS n, 100.0 * solo / nullif(total, 0) AS pct FROM t
UNION ALL SELECT 'duo', duo, 100.0 * duo / nullif(total, 0) FROM t
UNION ALL SELECT 'squad', squad, 100.0 * squad / nullif(total, 0) FROM t
"""

MODE_KILL_PLACEMENT_CURVE_SQL = f"""
WITH p AS (SELECT {_M} AS mode, {sql_int('kills')} AS kills, CAST({_Y} AS DOUBLE) AS y FROM match_stats)
SELECT mode, kills, count(*) AS n, avg(y) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(y) - 1.959964 * stddev_samp(y) / sqrt(count(*)) END AS ci_lo,
  CASE WHEN count(*) >= 2 THEN avg(y) + 1.959964 * stddev_samp(y) / sqrt(count(*)) END AS ci_hi
FROM p WHERE mode IS NOT NULL AND kills IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)
GROUP BY mode, kills
"""

MODE_BAND_LABEL_SQL = f"SELECT Id, loadedAt, {sql_int('numGroups')} AS numGroups, {_M} AS mode FROM match_stats"

DUO_BAND_ROWS_SQL = f"""
SELECT Id, loadedAt, {sql_int('numGroups')} AS numGroups, {sql_int('kills')} AS kills, {_Y} AS winPlacePerc
FROM match_stats WHERE {sql_int('numGroups')} > 25 AND {sql_int('numGroups')} <= 50
"""

MATCH_TYPE_SHARE_SQL = """
SELECT lower(trim(matchType)) AS matchType, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM match_stats GROUP BY 1
"""

MODE_VS_MATCH_TYPE_SQL = f"SELECT lower(trim(matchType)) AS matchType, {_M} AS mode, count(*) AS n FROM match_stats GROUP BY 1, 2"

REGION_MODE_SHARE_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1)
SELECT a.region, {_M.replace('numGroups', 'cur.numGroups')} AS mode, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM cur LEFT JOIN accounts a ON cur.account_id = a.account_id GROUP BY 1, 2
"""
