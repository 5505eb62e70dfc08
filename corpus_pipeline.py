"""Prepare a folder's documents for training: filter, deduplicate, decontaminate, mask credentials, pack.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the documents of the next stage, so a lost
executor never costs more than the stage it was working on.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.contamination import without_benchmark_passages
from dropzone.llm.credentials import without_credentials
from dropzone.llm.near_duplicates import without_near_duplicates
from dropzone.llm.packing import packed_pieces
from dropzone.llm.toxicity import toxicity
from dropzone.plans.output import new_run_dir, write_table
from dropzone.sources import read_table

MOST_TOXICITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return docs.where(toxicity(docs, read_table(spark, folder, "labels"))(F.col("text")) < MOST_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return without_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, with their token ids and places in training sequences."""
    return packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("credentials", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one made."""
    output = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), f"{output}/{name}")
    return docs
