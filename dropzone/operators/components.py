"""Connected components of a large graph of links, by repeated joins.

Every round applies two steps to all links at once.  The first ties the larger
neighbours of a node to its smallest neighbour, the second ties the smaller
ones to it.  The graph turns into stars around the smallest node of each
component after a number of rounds that grows with the logarithm of its size.
The links of a node are dealt to parts by their other end, and each part learns
the node's smallest neighbour from one row.  A node with very many links is thus
spread over as many tasks as there are parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.plans.output import new_run_dir, write_table

PARTS = 64


def _kept(links: DataFrame, folder: str, k: int) -> tuple[DataFrame, tuple]:
    """The links written to the shared folder (later steps don't depend on lost executors), and a fingerprint of them."""
    table = write_table(links.where("a != b").distinct(), f"{folder}/step-{k}")
    return table, tuple(table.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first())


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with the smallest ``b`` of each ``a`` as ``least``."""
    links = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = links.groupBy("a", "part").agg(F.min("b").alias("least"))
    return links.join(parts.withColumn("least", F.min("least").over(Window.partitionBy("a"))), ["a", "part"])


def _tied(links: DataFrame, larger: bool) -> DataFrame:
    """Links of each node's neighbours (larger ones, or smaller ones and the node itself) to the smallest neighbour."""
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    down = _with_least(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    return down.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of ``links(a, b)``.

    Null ends, links of a node to itself and repeated links are ignored; nodes
    without other links have no row.
    """
    folder = new_run_dir(links.sparkSession, "components")
    links, before = _kept(links.where("a is not null and b is not null"), folder, 0)
    k = 0
    while True:
        k += 1
        links, after = _kept(_tied(_tied(links, larger=True), larger=False), folder, k)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
