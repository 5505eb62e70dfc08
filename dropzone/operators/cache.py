"""Keep a pruned projection in executor storage while an operator makes several passes over it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` (memory, spilling to disk) for the duration of the block, then release it.

    Multi-pass operators (cutoff, bin rule, counts) would otherwise re-read and
    re-parse the source for every pass.  The persisted blocks are rebuilt from
    lineage if an executor is lost, so no pass depends on a single machine.
    """
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        # Already cached by an enclosing block: use it and leave its release to that block.
        yield df
        return
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
