"""What surrounds a kill: the revenge that follows it, and the killer's form until then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, utc_day
from dropzone.operators import current_rows, finite, unique_events
from dropzone.plans.matches import PLACEHOLDER_ACCOUNT
from dropzone.plans.sqltext import sql_finite, sql_float

REPLY_SECONDS = 10


def kill_trades(feed: DataFrame, export: DataFrame, within_seconds: int = REPLY_SECONDS) -> DataFrame:
    """Kills whose killer died soon after: seconds until then, and whether a teammate of the victim did it.

    A reply is another death, that of the killer, in the same match and at most
    ``within_seconds`` after the kill.  ``avenged`` needs a reply by a player whose
    current row has the victim's match and team, and who is neither the victim nor
    the killer.

    Kills meet replies by player and time slice, so players with any number of
    deaths are compared only with what lies close.  Teams are looked up for the
    few kills with a reply.
    """
    events = unique_events(feed.select("event_id", "receivedAt", "matchId", "eventTime", "killerId", "victimId"))
    events = events.withColumn("at", F.unix_micros("eventTime"))
    span = within_seconds * 1_000_000
    first = F.floor(F.col("at") / span)
    kills = events.where("killerId is not null and killerId != victimId").withColumn("slice", F.explode(F.array(first, first + 1)))
    replies = events.select(
        "matchId", F.col("victimId").alias("killerId"), first.alias("slice"), F.col("event_id").alias("reply_id"), F.col("at").alias("reply_at"), F.col("killerId").alias("avenger")
    )
    traded = kills.select("event_id", "matchId", "killerId", "victimId", "at", "slice").join(replies, ["matchId", "killerId", "slice"])
    traded = traded.where((F.col("reply_at") - F.col("at")).between(0, span) & (F.col("reply_id") != F.col("event_id")))

    teams = current_rows(export.select("Id", "loadedAt", "matchId", "groupId")).select("Id", F.struct("matchId", "groupId").alias("team"))
    avengers, victims = (teams.select(F.col("Id").alias(player), F.col("team").alias(f"{player}_team")) for player in ("avenger", "victimId"))
    known = traded.join(victims, "victimId", "left").join(avengers, "avenger", "left")
    avenged = (F.col("avenger_team") == F.col("victimId_team")) & (F.col("avenger") != F.col("victimId")) & (F.col("avenger") != F.col("killerId"))
    return known.groupBy("event_id").agg(
        F.first("matchId").alias("matchId"),
        (F.min(F.col("reply_at") - F.col("at")) / 1_000_000).alias("seconds"),
        F.max(F.coalesce(avenged, F.lit(False))).alias("avenged"),
    )


def form_before_kill(feed: DataFrame, export: DataFrame) -> DataFrame:
    """Every kill with its killer's matches finished before it, and their mean placement.

    Kills of unnamed or anonymised players have no form.  Each account's matches
    and kills are put in order of time within every day, and the totals of all
    earlier days are added: an account that plays without end is spread over as
    many tasks as it has days.
    """
    kills = unique_events(feed.select("event_id", "receivedAt", "eventTime", "killerId", "killerAccount")).where("killerId is not null")
    named = F.col("killerAccount").isNotNull() & (F.col("killerAccount") != PLACEHOLDER_ACCOUNT)
    rows = current_rows(export.select("Id", "loadedAt", "account_id", "matchId", "endedAt", "winPlacePerc"))
    rows = rows.where(F.col("account_id").isNotNull() & (F.col("account_id") != PLACEHOLDER_ACCOUNT))
    place = lenient_float("winPlacePerc").cast("double")
    # A match that an account played in several rows counts once, from the first of its ends.
    again = F.row_number().over(Window.partitionBy("account_id", "matchId").orderBy("endedAt", "Id")) > 1
    played = rows.select(
        F.col("account_id").alias("account"), F.col("endedAt").alias("at"), F.when(again, 0).otherwise(1).alias("match"),
        F.when(finite(place), place).alias("place"), F.lit(None).cast("long").alias("event_id"),
    )
    asked = kills.where(named).select(F.col("killerAccount").alias("account"), F.col("eventTime").alias("at"), F.lit(0).alias("match"), F.lit(None).cast("double").alias("place"), "event_id")
    both = played.unionByName(asked).withColumn("day", utc_day("at"))

    figures = {"matches": F.sum("match"), "places": F.count("place"), "placed": F.coalesce(F.sum("place"), F.lit(0.0))}
    # At the same instant, kills come before matches, which have not ended before them.
    today = Window.partitionBy("account", "day").orderBy("at", F.col("event_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = both.withColumns({c: F.sum("match").over(today) if c == "matches" else F.count("place").over(today) if c == "places" else F.coalesce(F.sum("place").over(today), F.lit(0.0)) for c in figures})
    days = both.groupBy("account", "day").agg(*(f.alias(c) for c, f in figures.items()))
    before = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("account", "day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in figures))
    joined = so_far.where("event_id is not null").join(earlier, ["account", "day"])
    total = {c: F.col(c) + F.col(f"{c}_before") for c in figures}
    found = joined.select("event_id", F.col("account").alias("killerAccount"), total["matches"].cast("long").alias("matches"), F.when(total["places"] > 0, total["placed"] / total["places"]).alias("mean_place"))
    unnamed = kills.where(~F.coalesce(named, F.lit(False))).select("event_id", "killerAccount", F.lit(0).cast("long").alias("matches"), F.lit(None).cast("double").alias("mean_place"))
    return found.unionByName(unnamed)


_EVENTS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY receivedAt) AS rn FROM kill_feed) WHERE rn = 1)"
_CURRENT = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1)"

KILL_TRADES_SQL = f"""
WITH e AS {_EVENTS}, c AS {_CURRENT}
SELECT k.event_id, any_value(k.matchId) AS matchId, min(epoch_us(r.eventTime) - epoch_us(k.eventTime)) / 1e6 AS seconds,
       bool_or(coalesce(v.matchId = a.matchId AND v.groupId = a.groupId AND a.Id NOT IN (k.victimId, k.killerId), FALSE)) AS avenged
FROM e k JOIN e r ON r.matchId = k.matchId AND r.victimId = k.killerId AND r.event_id <> k.event_id
                 AND epoch_us(r.eventTime) - epoch_us(k.eventTime) BETWEEN 0 AND {REPLY_SECONDS * 1_000_000}
LEFT JOIN c v ON v.Id = k.victimId LEFT JOIN c a ON a.Id = r.killerId
WHERE k.killerId <> k.victimId GROUP BY k.event_id
"""

FORM_BEFORE_KILL_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS} WHERE killerId IS NOT NULL),
c AS (SELECT account_id, matchId, endedAt, CAST({sql_float('winPlacePerc')} AS DOUBLE) AS y FROM {_CURRENT} WHERE account_id <> '{PLACEHOLDER_ACCOUNT}')
SELECT event_id, any_value(killerAccount) AS killerAccount, count(DISTINCT c.matchId) AS matches, avg(y) FILTER (WHERE {sql_finite('y')}) AS mean_place
FROM e LEFT JOIN c ON c.account_id = e.killerAccount AND c.endedAt < e.eventTime GROUP BY event_id
"""
