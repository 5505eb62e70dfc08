"""Rank players by whom they beat."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.operators import unique_events
from dropzone.plans.matches import PLACEHOLDER_ACCOUNT
from dropzone.plans.output import write_table

DAMPING = 0.85
PART_LINKS = 100_000  # links of one victim that a task handles together
STEPS = 5  # steps between two tables
TOLERANCE = 1e-5


def kill_links(feed: DataFrame) -> DataFrame:
    """``killer``, ``victim`` and ``kills`` between different known accounts, each event once."""
    events = unique_events(feed.select("event_id", "receivedAt", "killerAccount", "victimAccount"))
    known = f"killerAccount != victimAccount and killerAccount != '{PLACEHOLDER_ACCOUNT}' and victimAccount != '{PLACEHOLDER_ACCOUNT}'"
    return events.where(known).groupBy(F.col("killerAccount").alias("killer"), F.col("victimAccount").alias("victim")).agg(F.count("*").alias("kills"))


def killer_rank(links: DataFrame, folder: str) -> DataFrame:
    """``account_id`` and ``score`` of every account in ``links(killer, victim, kills)``; scores sum to 1.

    A victim passes 85% of its score on to its killers, by their share of its
    deaths.  What is not passed on is dealt to all accounts alike.  That even
    share is one number for all, so scores are the solution of
    ``weight = 1 + 0.85 * (shares of the victims' weights)``, scaled to sum 1.
    Weights grow from 1 towards it and stop when ``STEPS`` steps change none by
    more than a hundred-thousandth; what is left to come is then smaller still.

    Steps work on numbers in place of account ids, and on links that are dealt out
    and sorted once.  A victim with very many killers has its links dealt to several
    parts, each of which gets its weight, so it never lands in one task.
    """
    spark = links.sparkSession
    links = write_table(links, f"{folder}/links")
    names = links.select(F.explode(F.array("killer", "victim")).alias("account_id")).distinct()
    names = write_table(names.withColumn("account", F.monotonically_increasing_id()), f"{folder}/accounts")
    killers, victims = (names.select(F.col("account_id").alias(end), F.col("account").alias(f"{end}_no")) for end in ("killer", "victim"))
    deaths = links.groupBy("victim").agg(F.sum("kills").alias("deaths"), F.ceil(F.count("*") / PART_LINKS).alias("parts"))
    shares = links.join(deaths, "victim").join(victims, "victim").join(killers, "killer").select(
        F.col("killer_no").alias("killer"), F.col("victim_no").alias("victim"), (DAMPING * F.col("kills") / F.col("deaths")).alias("share"),
        F.pmod(F.xxhash64("killer"), "parts").alias("part"), "parts",
    )
    shares = write_table(shares, f"{folder}/shares")
    split = F.broadcast(shares.where("parts > 1").select("victim", "parts").distinct())  # a few at most
    # Dealt out like every join of the session, the links stay where they are in all steps.
    dealt = shares.select("killer", "victim", "part", "share").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "victim", "part")
    edges = dealt.sortWithinPartitions("victim", "part").persist(StorageLevel.MEMORY_AND_DISK)
    edges.count()
    passed, k = write_table(shares.select(F.col("killer").alias("account")).distinct().withColumn("passed", F.lit(0.0)), f"{folder}/step-0"), 0
    while True:
        k, before = k + 1, passed
        for _ in range(STEPS):
            heard = passed.withColumnRenamed("account", "victim").join(split, "victim", "left")
            heard = heard.select("victim", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), "passed")
            weight = 1 + F.coalesce("passed", F.lit(0.0))
            passed = edges.join(heard, ["victim", "part"], "left").groupBy(F.col("killer").alias("account")).agg(F.sum(F.col("share") * weight).alias("passed"))
        passed = write_table(passed, f"{folder}/step-{k}")
        change = (F.col("passed") - F.col("before")) / (1 + F.col("passed"))
        most = passed.join(before.withColumnRenamed("passed", "before"), "account").agg(F.max(F.abs(change))).first()[0]
        if most is None or most < TOLERANCE:
            break
    edges.unpersist()
    weights = names.join(passed, "account", "left").select("account_id", (1 + F.coalesce("passed", F.lit(0.0))).alias("weight"))
    weights = write_table(weights, f"{folder}/weights")
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("account_id", (F.col("weight") / F.lit(total)).alias("score"))
