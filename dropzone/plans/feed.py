"""Kill-telemetry analyses: death causes, weapons, kill distances and agreement with the stats export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions import utc_day, lenient_int, percent_of_total
from dropzone.operators import Pick, auto_histogram, current_rows, finite, order_statistics, unique_events
from dropzone.operators.quantiles import discrete_rank
from dropzone.plans.sqltext import sql_auto_histogram, sql_int

_EVENTS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY receivedAt) AS rn FROM kill_feed) WHERE rn = 1)"""
_CUR = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1)"""


def damage_reason_share(feed: DataFrame) -> DataFrame:
    """Delivered telemetry rows per damage reason and their percentage of all rows."""
    counts = feed.groupBy("damageReason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("damageReason", F.col("n").cast("long"), percent_of_total(F.col("n"), total).alias("pct"))


def kill_distance_histogram(feed: DataFrame) -> DataFrame:
    """Histogram (automatic bins) of killer-victim distance over unique events that have a killer."""
    kills = unique_events(feed.select("event_id", "receivedAt", "killerId", "distance"))
    return auto_histogram(kills.where(F.col("killerId").isNotNull()), "distance")


def _weapon_kills(feed: DataFrame) -> DataFrame:
    events = unique_events(feed.select("event_id", "receivedAt", "weapon_id", "damageReason"))
    return events.where(F.col("weapon_id").isNotNull()).groupBy("weapon_id").agg(
        F.count(F.lit(1)).alias("kills"), F.count_if(F.col("damageReason") == "head").alias("headshots")
    )


def weapon_category_share(feed: DataFrame, weapons: DataFrame) -> DataFrame:
    """Kills and percentage of kills per weapon category (unknown weapon ids as a NULL category).

    Events are counted per weapon first; the catalog is a fixed, small table
    and is broadcast.
    """
    per_weapon = _weapon_kills(feed).join(F.broadcast(weapons.select("weapon_id", "category")), "weapon_id", "left")
    counts = per_weapon.groupBy("category").agg(F.sum("kills").cast("long").alias("kills"))
    total = F.sum("kills").over(Window.partitionBy())
    return counts.select("category", "kills", percent_of_total(F.col("kills"), total).alias("pct"))


def headshot_rate_by_weapon(feed: DataFrame, weapons: DataFrame) -> DataFrame:
    """Kills, head-shot kills and head-shot rate per weapon id, with its catalog name."""
    per_weapon = _weapon_kills(feed).join(F.broadcast(weapons.select("weapon_id", "weaponName")), "weapon_id", "left")
    return per_weapon.select(
        "weapon_id", "weaponName", F.col("kills").cast("long"), F.col("headshots").cast("long"),
        (F.col("headshots") / F.col("kills")).alias("rate"),
    )


def feed_stats_kill_reconciliation(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Current player rows in matches the feed covers whose kill count disagrees with the feed's kills.

    The feed is reduced to kills per killer row and to the set of covered
    matches before any join, so the joins see one row per player row and per
    match.
    """
    events = unique_events(feed.select("event_id", "receivedAt", "matchId", "killerId"))
    feed_kills = events.where(F.col("killerId").isNotNull()).groupBy(F.col("killerId").alias("Id")).agg(
        F.count(F.lit(1)).alias("feed_kills")
    )
    covered = events.select("matchId").distinct()
    cur = current_rows(export.select("Id", "loadedAt", "matchId", "kills")).join(covered, "matchId", "left_semi")
    joined = cur.join(feed_kills, "Id", "left").select(
        "Id", "matchId", F.coalesce(F.col("feed_kills"), F.lit(0)).cast("long").alias("feed_kills"),
        lenient_int("kills").alias("stats_kills"),
    )
    return joined.where(F.col("stats_kills").isNull() | (F.col("stats_kills") != F.col("feed_kills")))


DAMAGE_REASON_SHARE_SQL = """
SELECT damageReason, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM kill_feed GROUP BY 1
"""

KILL_DISTANCE_HISTOGRAM_SQL = sql_auto_histogram(f"(SELECT distance FROM {_EVENTS} WHERE killerId IS NOT NULL)", "distance")

WEAPON_CATEGORY_SHARE_SQL = f"""
SELECT w.category, count(*) AS kills, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {_EVENTS} e LEFT JOIN weapons w ON e.weapon_id = w.weapon_id WHERE e.weapon_id IS NOT NULL GROUP BY 1
"""

HEADSHOT_RATE_BY_WEAPON_SQL = f"""
SELECT e.weapon_id, w.weaponName, count(*) AS kills, count(*) FILTER (WHERE damageReason = 'head') AS headshots,
       count(*) FILTER (WHERE damageReason = 'head') / count(*) AS rate
FROM {_EVENTS} e LEFT JOIN weapons w ON e.weapon_id = w.weapon_id WHERE e.weapon_id IS NOT NULL GROUP BY 1, 2
"""

FEED_STATS_KILL_RECONCILIATION_SQL = f"""
WITH e AS {_EVENTS},
fk AS (SELECT killerId AS Id, count(*) AS feed_kills FROM e WHERE killerId IS NOT NULL GROUP BY 1),
c AS (SELECT Id, matchId, {sql_int('kills')} AS stats_kills FROM {_CUR} WHERE matchId IN (SELECT matchId FROM e))
SELECT c.Id, c.matchId, coalesce(fk.feed_kills, 0) AS feed_kills, c.stats_kills
FROM c LEFT JOIN fk ON c.Id = fk.Id
WHERE c.stats_kills IS NULL OR c.stats_kills <> coalesce(fk.feed_kills, 0)
"""


def headshot_share_by_distance(feed: DataFrame, band_metres: int = 50) -> DataFrame:
    """Kills, head-shot kills and head-shot share per kill-distance band (unique events with a killer).

    Shows how accuracy falls with range; one scan and one partial-aggregated shuffle.
    """
    kills = unique_events(feed.select("event_id", "receivedAt", "killerId", "distance", "damageReason"))
    known = kills.where(F.col("killerId").isNotNull() & finite("distance"))
    band = F.try_multiply(F.floor(F.col("distance") / band_metres), F.lit(band_metres)).try_cast("long")
    counts = known.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("kills"), F.count_if(F.col("damageReason") == "head").alias("headshots")
    )
    return counts.select("band", "kills", "headshots", (F.col("headshots") / F.col("kills")).alias("share"))


def weapon_distance_profile(feed: DataFrame, weapons: DataFrame) -> DataFrame:
    """Per weapon category: kills with a known distance and the exact median and 90th percentile distance.

    The fixed catalog is broadcast; quantiles are exact discrete order statistics
    (rank ``ceil(q n)``) per category, a group count bounded by the catalog.
    """
    kills = unique_events(feed.select("event_id", "receivedAt", "weapon_id", "distance"))
    known = kills.where(F.col("weapon_id").isNotNull() & finite("distance"))
    tagged = known.join(F.broadcast(weapons.select("weapon_id", "category")), "weapon_id", "left")
    stats = order_statistics(
        tagged.select("category", "distance"), "distance",
        [Pick("p50", 0.5, discrete_rank(0.5)), Pick("p90", 0.9, discrete_rank(0.9))], keys=["category"],
    )
    return stats.select("category", F.col("n").alias("kills"), "p50", "p90")


HEADSHOT_SHARE_BY_DISTANCE_SQL = f"""
SELECT CAST(floor(distance / 50) * 50 AS BIGINT) AS band, count(*) AS kills,
       count(*) FILTER (WHERE damageReason = 'head') AS headshots,
       count(*) FILTER (WHERE damageReason = 'head') / count(*) AS share
FROM {_EVENTS} WHERE killerId IS NOT NULL AND distance IS NOT NULL AND NOT isnan(distance) AND NOT isinf(distance)
GROUP BY 1
"""

WEAPON_DISTANCE_PROFILE_SQL = f"""
WITH k AS (SELECT w.category, e.distance FROM {_EVENTS} e LEFT JOIN weapons w ON e.weapon_id = w.weapon_id
           WHERE e.weapon_id IS NOT NULL AND e.distance IS NOT NULL AND NOT isnan(e.distance) AND NOT isinf(e.distance)),
r AS (SELECT category, distance, row_number() OVER (PARTITION BY category ORDER BY distance) AS rn,
             count(*) OVER (PARTITION BY category) AS n FROM k)
SELECT category, max(n) AS kills,
       max(distance) FILTER (WHERE rn = greatest(CAST(ceil(0.5 * n) AS BIGINT), 1)) AS p50,
       max(distance) FILTER (WHERE rn = greatest(CAST(ceil(0.9 * n) AS BIGINT), 1)) AS p90
FROM r GROUP BY 1
"""


def late_feed_event_report(feed: DataFrame) -> DataFrame:
    """Per event day: events, those that arrive more than half an hour after their ten-minute window ends, and their kills and share."""
    window_end = F.timestamp_micros((F.floor(F.unix_micros("eventTime") / 600_000_000) + 1) * 600_000_000)
    events = unique_events(feed.select("event_id", "eventTime", "receivedAt", "killerId"))
    late = F.col("receivedAt") > window_end + F.expr("INTERVAL 30 MINUTES")
    counted = events.groupBy(utc_day("eventTime").alias("day")).agg(
        F.count("*").alias("events"), F.count_if(late).alias("late"), F.count_if(late & F.col("killerId").isNotNull()).alias("late_kills")
    )
    return counted.withColumn("late_pct", F.col("late") * 100.0 / F.col("events"))


LATE_FEED_EVENT_REPORT_SQL = """
WITH e AS (SELECT *, epoch_us(receivedAt) > (epoch_us(eventTime) // 600000000 + 1) * 600000000 + 1800000000 AS is_late FROM
           (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY receivedAt) AS rn FROM kill_feed) WHERE rn = 1)
SELECT CAST(eventTime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE is_late) AS late,
       count(killerId) FILTER (WHERE is_late) AS late_kills, 100.0 * count(*) FILTER (WHERE is_late) / count(*) AS late_pct
FROM e GROUP BY 1
"""
