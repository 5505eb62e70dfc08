"""Keep token totals by source, language and tokenizer up to date from batches of changes.

A change holds a document's state before and after it: only ``after`` for an
insert, only ``before`` for a delete, both for a revision.  Counting the old
state negatively and the new one positively gives additive differences, so the
totals never need the documents again.

A batch is committed in two steps: its differences go to a folder of their own,
then a one-row commit record names that folder.  Totals read only recorded
folders, one per batch.  A batch that failed half-way leaves nothing that counts
and can be sent again; a batch that is sent twice counts once.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.packing import byte_pair_encoding

TOKENIZERS = ("byte_bpe_50k",)
KEYS = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string"


def token_count(text: Column, tokenizer: str, tokenizer_dir: str) -> Column:
    """Tokens of each text; none for null."""
    path = os.path.join(tokenizer_dir, f"{tokenizer}.tiktoken")

    def count(texts: pa.Array) -> pa.Array:
        encode = byte_pair_encoding(path)
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(text.cast("string"))


def count_differences(changes: DataFrame, tokenizers: tuple[str, ...] = TOKENIZERS, tokenizer_dir: str | None = None) -> DataFrame:
    """What ``changes(before, after)``, structs of ``source``, ``lang`` and ``text``, add to the totals; may be negative."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    states = [
        changes.where(F.col(c).isNotNull()).select(F.lit(sign).alias("sign"), *(F.col(f"{c}.{f}").alias(f) for f in ("source", "lang", "text")))
        for c, sign in (("before", -1), ("after", 1))
    ]
    counts = [F.struct(F.lit(t).alias("tokenizer"), token_count(F.col("text"), t, tokenizer_dir).alias("tokens")) for t in tokenizers]
    counted = states[0].union(states[1]).select("sign", "source", "lang", F.explode(F.array(*counts)).alias("count"))
    return counted.select("sign", "source", "lang", "count.*").groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )


def _commits(spark: SparkSession, table: str) -> DataFrame:
    """The recorded attempt of each batch; the first by name, should two have been recorded at once."""
    try:
        records = spark.read.schema(COMMITS).option("recursiveFileLookup", True).parquet(f"{table}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        records = spark.createDataFrame([], COMMITS)
    return records.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit_batch(changes: DataFrame, table: str, batch: str, tokenizers: tuple[str, ...] = TOKENIZERS, tokenizer_dir: str | None = None) -> bool:
    """Add a batch of changes to the totals at ``table``; returns False, and adds nothing, if it has been committed before."""
    spark = changes.sparkSession
    if not _commits(spark, table).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    count_differences(changes, tokenizers, tokenizer_dir).write.parquet(f"{table}/differences/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.parquet(f"{table}/commits/{attempt}")
    return True


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all committed batches; groups without documents are left out.

    Null sources and languages are groups of their own.
    """
    commits = _commits(spark, table)
    if commits.isEmpty():
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    differences = spark.read.parquet(f"{table}/differences").join(commits.select("attempt"), "attempt", "left_semi")
    totals = differences.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
