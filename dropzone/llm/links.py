"""Links that are found block by block, and counted without listing them.

A task compares a block of items and keeps the links to itself.  It reports, for
every linked item, how many links it found and the smallest item that these
reach.  Counts add up over all blocks, and the reached items are enough to tell
the connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.operators.components import components
from dropzone.plans.output import new_run_dir, write_table

FOUND = "node long, label long, links long"


def reached_minimum(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` points, the smallest point it can reach over the links between ``left`` and ``right``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            return label


def found_links(ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """What one comparison of a block adds: per linked point its smallest reachable id there and the weight of its links.

    ``ids`` must ascend.  The links themselves stay in the task, so the result
    is no longer than the block, however dense it is.
    """
    total = np.bincount(left, weights[right], len(ids)) + np.bincount(right, weights[left], len(ids))
    linked = np.flatnonzero(total)
    label = reached_minimum(len(ids), left, right)
    columns = [ids[linked], ids[label[linked]], total[linked].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "label", "links"])


def linked_nodes(found: DataFrame) -> DataFrame:
    """``node``, ``component`` and ``links`` of every linked node, from the findings of all blocks."""
    found = write_table(found, new_run_dir(found.sparkSession, "links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(joined, "node")
