"""How players come back, improve within a session, and stick together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, lenient_int, utc_day
from dropzone.operators import current_rows, finite, session_ids
from dropzone.operators.components import components
from dropzone.plans.matches import PLACEHOLDER_ACCOUNT, SESSION_GAP_SECONDS
from dropzone.plans.sqltext import sql_finite, sql_float, sql_int


def _named(rows: DataFrame) -> DataFrame:
    """Rows of real accounts: neither missing nor the one that anonymised players share."""
    return rows.where(F.col("account_id").isNotNull() & (F.col("account_id") != PLACEHOLDER_ACCOUNT))


def weekly_account_retention(export: DataFrame) -> DataFrame:
    """Per week in which accounts were first active and number of weeks later: how many of them are active again, and their share."""
    active = _named(export).select("account_id", F.trunc(utc_day("endedAt"), "week").alias("week")).distinct()
    first = active.groupBy("account_id").agg(F.min("week").alias("cohort_week"))
    counts = active.join(first, "account_id").groupBy("cohort_week", "week").agg(F.count("*").alias("accounts"))
    sizes = counts.where("week = cohort_week").select("cohort_week", F.col("accounts").alias("size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "accounts", (F.col("accounts") * 100.0 / F.col("size")).alias("pct")
    )


def session_performance(export: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Mean kills and placement by the position of a match in its account's play session; matches that end together share one."""
    rows = _named(current_rows(export.select("Id", "loadedAt", "account_id", "endedAt", "kills", "winPlacePerc")))
    numbered = session_ids(rows, ["account_id"], "endedAt", gap_seconds, tiebreak=["Id"])
    place = lenient_float("winPlacePerc").cast("double")
    position = F.dense_rank().over(Window.partitionBy("account_id", "session_no").orderBy("endedAt"))
    return numbered.select(position.cast("long").alias("position"), lenient_int("kills").alias("k"), F.when(finite(place), place).alias("y")).groupBy("position").agg(
        F.count("*").alias("rows"), F.avg("k").alias("mean_kills"), F.avg("y").alias("mean_place")
    )


def premade_player_groups(export: DataFrame, least_matches: int = 2) -> DataFrame:
    """Accounts that shared a team in several matches, with the smallest account and the size of the group they form through any number of others."""
    members = _named(current_rows(export.select("Id", "loadedAt", "account_id", "matchId", "groupId"))).select("matchId", "groupId", "account_id").distinct()
    mates = members.select("matchId", "groupId", F.col("account_id").alias("mate"))
    together = members.join(mates, ["matchId", "groupId"]).where("account_id < mate")
    links = together.groupBy("account_id", "mate").agg(F.count_distinct("matchId").alias("n")).where(F.col("n") >= least_matches)
    found = components(links.select(F.col("account_id").alias("a"), F.col("mate").alias("b")))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("account_id"), F.col("component").alias("group_id"), "size")


_NAMED = f"account_id IS NOT NULL AND account_id <> '{PLACEHOLDER_ACCOUNT}'"
_CURRENT = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1)"

WEEKLY_ACCOUNT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT account_id, CAST(date_trunc('week', endedAt AT TIME ZONE 'UTC') AS DATE) AS w FROM match_stats WHERE {_NAMED}),
c AS (SELECT *, min(w) OVER (PARTITION BY account_id) AS cohort_week FROM a),
n AS (SELECT cohort_week, CAST((w - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS accounts FROM c GROUP BY 1, 2)
SELECT *, 100.0 * accounts / max(accounts) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY cohort_week) AS pct FROM n
"""

SESSION_PERFORMANCE_SQL = f"""
WITH r AS (SELECT *, epoch_us(endedAt) AS t FROM {_CURRENT} WHERE {_NAMED}),
s AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY account_id ORDER BY t) > {SESSION_GAP_SECONDS * 1_000_000} THEN 1 ELSE 0 END AS opens FROM r),
n AS (SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY t) AS no FROM s),
p AS (SELECT dense_rank() OVER (PARTITION BY account_id, no ORDER BY t) AS position, {sql_int('kills')} AS k, CAST({sql_float('winPlacePerc')} AS DOUBLE) AS y FROM n)
SELECT position, count(*) AS rows, avg(k) AS mean_kills, avg(y) FILTER (WHERE {sql_finite('y')}) AS mean_place FROM p GROUP BY 1
"""

PREMADE_PLAYER_GROUPS_SQL = f"""
WITH RECURSIVE m AS (SELECT DISTINCT matchId, groupId, account_id FROM {_CURRENT} WHERE {_NAMED}),
l AS (SELECT x.account_id AS a, y.account_id AS b FROM m x JOIN m y ON x.matchId = y.matchId AND x.groupId = y.groupId AND x.account_id <> y.account_id
      GROUP BY 1, 2 HAVING count(DISTINCT x.matchId) >= 2),
r AS (SELECT a, a AS reached FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.reached = l.a),
g AS (SELECT a AS account_id, min(reached) AS group_id FROM r GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY group_id) AS size FROM g
"""
