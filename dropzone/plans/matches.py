"""Match, team and account rollups over current export rows.

Every rollup aggregates the export first (partial aggregation collapses hot
keys such as the shared placeholder account on the map side) and only then
joins the one-row-per-key result with the match or account table, so no join
ever sees a skewed key with raw rows behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, lenient_int, mode_label, normalise_label, parse_stat, stat_kind, utc_day
from dropzone.operators import current_rows, finite, group_mean_ci, sessions, unique_events
from dropzone.plans.kills import PLACEHOLDER_ACCOUNT
from dropzone.plans.sqltext import sql_finite, sql_float, sql_int

SESSION_GAP_SECONDS = 45 * 60


def team_totals(export: DataFrame) -> DataFrame:
    """Per (match, team): members, summed kills and finite damage, and the team's best placement."""
    cur = current_rows(export.select("Id", "loadedAt", "matchId", "groupId", "kills", "damageDealt", "winPlacePerc"))
    k, d, y = lenient_int("kills"), lenient_float("damageDealt"), lenient_float("winPlacePerc")
    return cur.groupBy("matchId", "groupId").agg(
        F.count(F.lit(1)).alias("players"),
        F.coalesce(F.sum(k), F.lit(0)).cast("long").alias("kills"),
        F.coalesce(F.sum(F.when(finite(d), d.cast("double"))), F.lit(0.0)).alias("damage"),
        F.max(F.when(finite(y), y)).alias("place"),
    )


def match_rollup(export: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: map, queue and start from the match record, players, teams, kills and mean walk."""
    cur = current_rows(export.select("Id", "loadedAt", "matchId", "groupId", "kills", "walkDistance"))
    w = lenient_float("walkDistance")
    per_match = cur.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_distinct("groupId").alias("teams"),
        F.coalesce(F.sum(lenient_int("kills")), F.lit(0)).cast("long").alias("kills"),
        F.avg(F.when(finite(w), w.cast("double"))).alias("mean_walk"),
    )
    record = matches.select("matchId", "mapName", "matchType", "startedAt")
    return per_match.join(record, on="matchId", how="left").select(
        "matchId", "mapName", "matchType", "startedAt", "players", "teams", "kills", "mean_walk"
    )


def match_consistency_check(export: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows whose match facts disagree with the match record, per (match, field); 'missing' for unknown matches.

    Current rows are first folded to distinct (match, facts) combinations with
    their counts, so the join with the match table sees a few rows per match.
    """
    cur = current_rows(export.select("Id", "loadedAt", "matchId", "matchType", "matchDuration", "maxPlace", "numGroups"))
    facts = cur.select(
        "matchId",
        normalise_label("matchType").alias("matchType"),
        lenient_int("matchDuration").alias("matchDuration"),
        lenient_int("maxPlace").alias("maxPlace"),
        lenient_int("numGroups").alias("numGroups"),
    ).groupBy("matchId", "matchType", "matchDuration", "maxPlace", "numGroups").agg(F.count(F.lit(1)).alias("c"))
    rec = matches.select(
        "matchId",
        F.col("matchType").alias("m_matchType"),
        F.col("matchDuration").alias("m_matchDuration"),
        F.col("maxPlace").alias("m_maxPlace"),
        F.col("numGroups").alias("m_numGroups"),
        F.lit(True).alias("_known"),
    )
    joined = facts.join(rec, on="matchId", how="left")
    fields = ["matchType", "matchDuration", "maxPlace", "numGroups"]
    known = F.col("_known").isNotNull()
    entries = [
        F.struct(
            F.lit(f).alias("field"),
            (known & F.col(f).isNotNull() & (F.col(f) != F.col(f"m_{f}"))).alias("bad"),
        )
        for f in fields
    ] + [F.struct(F.lit("missing").alias("field"), (~known).alias("bad"))]
    flagged = joined.select("matchId", "c", F.inline(F.array(*entries))).where(F.col("bad"))
    return flagged.groupBy("matchId", "field").agg(F.sum("c").cast("long").alias("n"))


def daily_match_volume(matches: DataFrame, export: DataFrame) -> DataFrame:
    """Per UTC start day: match records starting that day and distinct player rows in those matches."""
    days = matches.select("matchId", utc_day("startedAt").alias("day"))
    per_day_matches = days.groupBy("day").agg(F.count(F.lit(1)).alias("matches"))
    ids = export.select("matchId", "Id").distinct().join(days, on="matchId", how="inner")
    per_day_players = ids.groupBy("day").agg(F.count_distinct("Id").alias("players"))
    return per_day_matches.join(per_day_players, on="day", how="left").select(
        "day", F.col("matches").cast("long"), F.coalesce(F.col("players"), F.lit(0)).cast("long").alias("players")
    )


def account_career(export: DataFrame, accounts: DataFrame) -> DataFrame:
    """Career totals per account over current rows, with the stored name and region."""
    cur = current_rows(export.select("Id", "loadedAt", "account_id", "matchId", "kills", "winPlacePerc"))
    y = lenient_float("winPlacePerc")
    totals = cur.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("matchId").alias("matches"),
        F.coalesce(F.sum(lenient_int("kills")), F.lit(0)).cast("long").alias("kills"),
        F.avg(F.when(finite(y), y.cast("double"))).alias("mean_place"),
        F.count_if(y == 1).alias("wins"),
    )
    names = accounts.select("account_id", "displayName", "region")
    return totals.join(names, on="account_id", how="left").select(
        "account_id", "displayName", "region", "matches", "kills", "mean_place", "wins"
    )


def account_sessions(export: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Play sessions per named account: runs of matches whose ends lie within the gap of each other."""
    cur = current_rows(export.select("Id", "loadedAt", "account_id", "matchId", "endedAt"))
    named = cur.where(F.col("account_id").isNotNull() & (F.col("account_id") != PLACEHOLDER_ACCOUNT))
    return sessions(
        named, ["account_id"], "endedAt", gap_seconds, [F.count_distinct("matchId").alias("matches")], tiebreak=["Id"]
    )


_CUR = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1)"""

TEAM_TOTALS_SQL = f"""
WITH c AS (SELECT matchId, groupId, {sql_int('kills')} AS k, CAST({sql_float('damageDealt')} AS DOUBLE) AS d,
                  {sql_float('winPlacePerc')} AS y FROM {_CUR})
SELECT matchId, groupId, count(*) AS players, CAST(coalesce(sum(k), 0) AS BIGINT) AS kills,
       coalesce(sum(d) FILTER (WHERE {sql_finite('d')}), 0) AS damage, max(y) FILTER (WHERE {sql_finite('y')}) AS place
FROM c GROUP BY 1, 2
"""

MATCH_ROLLUP_SQL = f"""
WITH c AS (SELECT matchId, groupId, {sql_int('kills')} AS k, CAST({sql_float('walkDistance')} AS DOUBLE) AS w FROM {_CUR}),
g AS (SELECT matchId, count(*) AS players, count(DISTINCT groupId) AS teams, CAST(coalesce(sum(k), 0) AS BIGINT) AS kills,
             avg(w) FILTER (WHERE {sql_finite('w')}) AS mean_walk FROM c GROUP BY 1)
SELECT g.matchId, m.mapName, m.matchType, m.startedAt, players, teams, kills, mean_walk
FROM g LEFT JOIN matches m ON g.matchId = m.matchId
"""

MATCH_CONSISTENCY_CHECK_SQL = f"""
WITH c AS (SELECT matchId, lower(trim(matchType)) AS mt, {sql_int('matchDuration')} AS md, {sql_int('maxPlace')} AS mp,
                  {sql_int('numGroups')} AS ng FROM {_CUR}),
j AS (SELECT c.*, m.matchId AS known, m.matchType AS m_mt, m.matchDuration AS m_md, m.maxPlace AS m_mp, m.numGroups AS m_ng
      FROM c LEFT JOIN matches m ON c.matchId = m.matchId),
f AS (
  SELECT matchId, 'matchType' AS field FROM j WHERE known IS NOT NULL AND mt IS NOT NULL AND mt <> m_mt
  UNION ALL SELECT matchId, 'matchDuration' FROM j WHERE known IS NOT NULL AND md IS NOT NULL AND md <> m_md
  UNION ALL SELECT matchId, 'maxPlace' FROM j WHERE known IS NOT NULL AND mp IS NOT NULL AND mp <> m_mp
  UNION ALL SELECT matchId, 'numGroups' FROM j WHERE known IS NOT NULL AND ng IS NOT NULL AND ng <> m_ng
  UNION ALL SELECT matchId, 'missing' FROM j WHERE known IS NULL)
SELECT matchId, field, count(*) AS n FROM f GROUP BY 1, 2
"""

DAILY_MATCH_VOLUME_SQL = """
WITH d AS (SELECT matchId, CAST(startedAt AT TIME ZONE 'UTC' AS DATE) AS day FROM matches)
SELECT d.day, count(DISTINCT d.matchId) AS matches, count(DISTINCT s.Id) AS players
FROM d LEFT JOIN match_stats s ON s.matchId = d.matchId GROUP BY 1
"""

ACCOUNT_CAREER_SQL = f"""
WITH c AS (SELECT account_id, matchId, {sql_int('kills')} AS k, {sql_float('winPlacePerc')} AS y FROM {_CUR}
           WHERE account_id IS NOT NULL),
t AS (SELECT account_id, count(DISTINCT matchId) AS matches, CAST(coalesce(sum(k), 0) AS BIGINT) AS kills,
             avg(CAST(y AS DOUBLE)) FILTER (WHERE {sql_finite('y')}) AS mean_place, count(*) FILTER (WHERE y = 1) AS wins
      FROM c GROUP BY 1)
SELECT t.account_id, a.displayName, a.region, matches, kills, mean_place, wins
FROM t LEFT JOIN accounts a ON t.account_id = a.account_id
"""

ACCOUNT_SESSIONS_SQL = f"""
WITH c AS (SELECT Id, account_id, matchId, endedAt FROM {_CUR}
           WHERE account_id IS NOT NULL AND account_id <> '{PLACEHOLDER_ACCOUNT}'),
g AS (SELECT *, CASE WHEN lag(endedAt) OVER w IS NULL
                       OR epoch_us(endedAt) - epoch_us(lag(endedAt) OVER w) > 2700000000 THEN 1 ELSE 0 END AS s
      FROM c WINDOW w AS (PARTITION BY account_id ORDER BY endedAt, Id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY account_id ORDER BY endedAt, Id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT account_id, min(endedAt) AS session_start, max(endedAt) AS session_end, count(DISTINCT matchId) AS matches
FROM n GROUP BY account_id, sn
"""


def team_size_placement_curve(export: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean team placement per game mode and team size (current rows per team), with normal 95% intervals.

    Compares full and short-handed teams.  Teams are folded from current rows
    first (partial aggregation per match and team); the mode comes from the
    match record's team count, so only teams of recorded matches are counted.
    """
    cur = current_rows(export.select("Id", "loadedAt", "matchId", "groupId", "winPlacePerc"))
    y = lenient_float("winPlacePerc")
    teams = cur.groupBy("matchId", "groupId").agg(
        F.count(F.lit(1)).alias("players"), F.max(F.when(finite(y), y.cast("double"))).alias("place")
    )
    mode = matches.select("matchId", mode_label("numGroups").alias("mode"))
    return group_mean_ci(teams.join(mode, "matchId"), ["mode", "players"], "place")


TEAM_SIZE_PLACEMENT_CURVE_SQL = f"""
WITH c AS (SELECT matchId, groupId, CAST({sql_float('winPlacePerc')} AS DOUBLE) AS y FROM {_CUR}),
t AS (SELECT matchId, groupId, count(*) AS players, max(y) FILTER (WHERE {sql_finite('y')}) AS place FROM c GROUP BY 1, 2),
j AS (SELECT CASE WHEN m.numGroups > 50 THEN 'solo' WHEN m.numGroups > 25 THEN 'duo' ELSE 'squad' END AS mode,
             t.players, t.place FROM t JOIN matches m ON t.matchId = m.matchId)
SELECT mode, players, count(*) AS n, avg(place) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(place) - 1.959964 * stddev_samp(place) / sqrt(count(*)) END AS ci_lo,
  CASE WHEN count(*) >= 2 THEN avg(place) + 1.959964 * stddev_samp(place) / sqrt(count(*)) END AS ci_hi
FROM j WHERE place IS NOT NULL AND NOT isnan(place) GROUP BY 1, 2
"""


def match_survival_curve(feed: DataFrame, matches: DataFrame, export: DataFrame) -> DataFrame:
    """Per map and minute since match start with a death: deaths, and the share of the map's players still alive after it."""
    events = unique_events(feed.select("event_id", "receivedAt", "matchId", "eventTime", "victimId"))
    seen = matches.join(events.select("matchId").distinct(), "matchId", "left_semi").select("matchId", "mapName", "startedAt")
    players = export.select("matchId", "Id").distinct()
    deaths = events.groupBy("matchId", F.col("victimId").alias("Id")).agg(F.min("eventTime").alias("death"))
    fates = players.join(deaths, ["matchId", "Id"], "left").join(seen, "matchId")
    minute = F.floor((F.unix_micros("death") - F.unix_micros("startedAt")) / 60_000_000)
    # One row per map and minute; players without a death have no minute.
    counts = fates.groupBy("mapName", minute.alias("minute")).agg(F.count("*").alias("deaths"))
    by_map = Window.partitionBy("mapName")
    dead = F.sum(F.when(F.col("minute").isNotNull(), F.col("deaths"))).over(by_map.orderBy(F.col("minute").asc_nulls_last()))
    total = F.sum("deaths").over(by_map)
    return counts.select("mapName", "minute", "deaths", (F.lit(100.0) * (total - dead) / total).alias("alive_pct")).where("minute is not null")


TEAM_STATS = ("kills", "damageDealt", "heals", "boosts", "walkDistance", "rideDistance")


def team_placement_features(export: DataFrame) -> DataFrame:
    """Per team of a match: players, placement, and for each stat the team's mean and the share of the other teams with a lower one."""
    rows = current_rows(export.select("Id", "loadedAt", "matchId", "groupId", "winPlacePerc", *TEAM_STATS))
    place = lenient_float("winPlacePerc")
    parsed = {x: parse_stat(x).cast("double") for x in TEAM_STATS}
    # Every rank sorts the teams of a task once more.  A given number of parts is kept, where Spark would merge small ones into few large tasks.
    parts = int(export.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    teams = rows.repartition(parts, "matchId").groupBy("matchId", "groupId").agg(
        F.count("*").alias("players"), F.max(F.when(finite(place), place)).alias("place"), *(F.avg(F.when(finite(v), v)).alias(f"{x}_mean") for x, v in parsed.items())
    )
    match = Window.partitionBy("matchId")

    def rank(x: str) -> Column:
        lower = F.rank().over(match.orderBy(F.col(f"{x}_mean").asc_nulls_last())) - 1
        others = F.count(f"{x}_mean").over(match) - 1
        return F.when(F.col(f"{x}_mean").isNotNull() & (others > 0), lower / others)

    return teams.select("matchId", "groupId", "players", "place", *(c for x in TEAM_STATS for c in (F.col(f"{x}_mean"), rank(x).alias(f"{x}_rank"))))


MATCH_SURVIVAL_CURVE_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY receivedAt) AS rn FROM kill_feed) WHERE rn = 1),
p AS (SELECT DISTINCT s.matchId, s.Id, m.mapName, m.startedAt FROM match_stats s JOIN matches m ON s.matchId = m.matchId
      WHERE s.matchId IN (SELECT matchId FROM e)),
d AS (SELECT matchId, victimId, min(eventTime) AS t FROM e GROUP BY 1, 2),
f AS (SELECT p.mapName, CAST(floor((epoch_us(d.t) - epoch_us(p.startedAt)) / 60000000) AS BIGINT) AS minute
      FROM p LEFT JOIN d ON p.matchId = d.matchId AND p.Id = d.victimId),
n AS (SELECT mapName, count(*) AS players FROM f GROUP BY 1),
c AS (SELECT mapName, minute, count(*) AS deaths FROM f WHERE minute IS NOT NULL GROUP BY 1, 2)
SELECT c.mapName, c.minute, c.deaths,
       100.0 * (n.players - sum(c.deaths) OVER (PARTITION BY c.mapName ORDER BY c.minute)) / n.players AS alive_pct
FROM c JOIN n ON c.mapName IS NOT DISTINCT FROM n.mapName
"""


def _rank_sql(x: str) -> str:
    return (
        f"{x}_mean, (SELECT CAST(count(*) FILTER (WHERE o.{x}_mean < t.{x}_mean) AS DOUBLE) / nullif(count(o.{x}_mean), 0) FROM t o "
        f"WHERE o.matchId = t.matchId AND o.groupId <> t.groupId AND t.{x}_mean IS NOT NULL) AS {x}_rank"
    )


TEAM_PLACEMENT_FEATURES_SQL = f"""
WITH c AS (SELECT matchId, groupId, {sql_float('winPlacePerc')} AS y, {', '.join(f"CAST({(sql_int if stat_kind(x) == 'int' else sql_float)(x)} AS DOUBLE) AS {x}" for x in TEAM_STATS)} FROM {_CUR}),
t AS (SELECT matchId, groupId, count(*) AS players, max(y) FILTER (WHERE {sql_finite('y')}) AS place,
             {', '.join(f"avg({x}) FILTER (WHERE {sql_finite(x)}) AS {x}_mean" for x in TEAM_STATS)} FROM c GROUP BY 1, 2)
SELECT matchId, groupId, players, place, {', '.join(map(_rank_sql, TEAM_STATS))}
FROM t
"""
