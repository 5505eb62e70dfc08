"""How many accounts are reached, from stored daily summaries instead of rows.

A summary holds a sketch of the accounts seen on one day in one map, mode and
region.  Sketches merge without counting anybody twice, so the same summaries
answer any range of days and any grouping.  Their number depends on the days
and groups, not on the rows, and none exceeds 128 KiB.  Rows that arrive later
are summarised on their own and added; rows that arrive again change nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions import lenient_int, mode_label, utc_day
from dropzone.plans.matches import PLACEHOLDER_ACCOUNT
from dropzone.plans.sqltext import sql_int, sql_mode

PRECISION = 17  # a standard error of 0.3%
GROUPS = ("map", "mode", "region")


def daily_reach(export: DataFrame, matches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summaries to store: ``day``, ``map``, ``mode``, ``region`` and the sketch ``reached``; unknown maps, modes and regions are null."""
    rows = export.where(F.col("account_id") != PLACEHOLDER_ACCOUNT)
    rows = rows.select("matchId", "account_id", utc_day("endedAt").alias("day"), mode_label(lenient_int("numGroups")).alias("mode"))
    rows = rows.join(matches.select("matchId", F.col("mapName").alias("map")), "matchId", "left")
    rows = rows.join(accounts.select("account_id", "region"), "account_id", "left")
    return rows.groupBy("day", *GROUPS).agg(F.hll_sketch_agg("account_id", F.lit(PRECISION)).alias("reached"))


def reach_between(summaries: DataFrame, first: date | None = None, last: date | None = None, by: tuple[str, ...] = GROUPS) -> DataFrame:
    """Accounts reached from ``first`` to ``last``, both included, per group of ``by``."""
    if first is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first))
    if last is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last))
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("reached")).alias("accounts"))


def reach_cube(summaries: DataFrame) -> DataFrame:
    """Accounts per month, map, mode and region with all subtotals; a column that is summed over holds ``all``."""
    keys = ("month", *GROUPS)
    # Days are merged first, so that each subtotal reads months.
    months = summaries.groupBy(F.date_format("day", "yyyy-MM").alias("month"), *GROUPS).agg(F.hll_union_agg("reached").alias("reached"))
    cube = months.cube(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("reached")).alias("accounts"), *(F.grouping(k).alias(f"over_{k}") for k in keys))
    return cube.select(*(F.when(F.col(f"over_{k}") == 1, "all").otherwise(F.col(k)).alias(k) for k in keys), "accounts")


# Exact counts, which the sketches come close to.
REACH_CUBE_SQL = f"""
WITH r AS (SELECT strftime(endedAt AT TIME ZONE 'UTC', '%Y-%m') AS month, m.mapName AS map, {sql_mode(sql_int('s.numGroups'))} AS mode, a.region, s.account_id
           FROM match_stats s LEFT JOIN matches m ON s.matchId = m.matchId LEFT JOIN accounts a ON s.account_id = a.account_id
           WHERE s.account_id IS NOT NULL AND s.account_id <> '{PLACEHOLDER_ACCOUNT}')
SELECT CASE WHEN grouping(month) = 1 THEN 'all' ELSE month END AS month, CASE WHEN grouping(map) = 1 THEN 'all' ELSE map END AS map,
       CASE WHEN grouping(mode) = 1 THEN 'all' ELSE mode END AS mode, CASE WHEN grouping(region) = 1 THEN 'all' ELSE region END AS region,
       count(DISTINCT account_id) AS accounts
FROM r GROUP BY CUBE (month, map, mode, region)
"""
