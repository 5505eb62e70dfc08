"""Which weapon categories killers go through within a match, one after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.operators import unique_events
from dropzone.plans.output import new_run_dir, write_table

PLAYER = ("matchId", "killerId")


def category_steps(feed: DataFrame, weapons: DataFrame) -> DataFrame:
    """Each killer's weapon categories in a match, in order and numbered from 1; kills with the same one in a row are one step."""
    events = unique_events(feed.select("event_id", "receivedAt", "matchId", "eventTime", "killerId", "weapon_id")).where("killerId is not null")
    # The catalog is a fixed, small table.
    named = events.join(F.broadcast(weapons.select("weapon_id", "category")), "weapon_id").where("category is not null")
    in_order = Window.partitionBy(*PLAYER).orderBy("eventTime", "event_id")
    switched = named.withColumn("before", F.lag("category").over(in_order)).where("before is null or before != category")
    return switched.select(*PLAYER, F.row_number().over(in_order).alias("place"), "category")


def weapon_switch_paths(feed: DataFrame, weapons: DataFrame, least_killers: int = 2) -> DataFrame:
    """Every sequence of two or more categories that at least ``least_killers`` killers went through without a gap.

    ``killers`` counts each killer of a match once, ``share`` is their part of all
    killers with a known weapon.  Sequences grow by one category at a time, and only
    where both shorter ones in them are frequent, as a longer one can't have more
    killers.  Long rows of kills therefore cost no more than what they share with others.
    """
    folder = new_run_dir(feed.sparkSession, "weapon-switches")
    steps = write_table(category_steps(feed, weapons), f"{folder}/steps")
    total = steps.where("place = 1").count()
    in_order = Window.partitionBy(*PLAYER).orderBy("place")
    runs = steps.select(*PLAYER, "place", F.col("category").alias("path"), F.col("category").alias("last"))
    found = []
    while True:
        following = runs.withColumns({"next": F.lead("last").over(in_order), "next_place": F.lead("place").over(in_order)}).where("next_place = place + 1")
        longer = following.select(*PLAYER, "place", F.concat_ws(" > ", "path", "next").alias("path"), F.col("next").alias("last"))
        longer = write_table(longer, f"{folder}/runs-{len(found) + 2}")
        counts = longer.select(*PLAYER, "path").distinct().groupBy("path").agg(F.count("*").alias("killers")).where(F.col("killers") >= least_killers)
        found.append(write_table(counts, f"{folder}/paths-{len(found) + 2}"))
        if found[-1].isEmpty():
            break
        runs = longer.join(found[-1].select("path"), "path", "left_semi")
    return reduce(DataFrame.unionAll, found).select("path", "killers", (F.col("killers") / max(total, 1)).alias("share"))


WEAPON_SWITCH_PATHS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY receivedAt) AS rn FROM kill_feed) WHERE rn = 1 AND killerId IS NOT NULL),
c AS (SELECT *, lag(category) OVER (PARTITION BY matchId, killerId ORDER BY eventTime, event_id) AS before FROM e JOIN weapons USING (weapon_id) WHERE category IS NOT NULL),
p AS (SELECT matchId, killerId, list(category ORDER BY eventTime, event_id) AS steps FROM c WHERE before IS NULL OR before <> category GROUP BY ALL),
i AS (SELECT *, unnest(range(1, len(steps))) AS first FROM p),
s AS (SELECT DISTINCT matchId, killerId, array_to_string(steps[first:last], ' > ') AS path FROM (SELECT *, unnest(range(first + 1, len(steps) + 1)) AS last FROM i))
SELECT path, count(*) AS killers, count(*) / (SELECT count(*) FROM p) AS share FROM s GROUP BY path HAVING count(*) >= 2
"""
