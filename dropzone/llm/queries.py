"""The corpus operators applied to whole tables of a folder, with the columns that reports and checks read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.contamination import overlap
from dropzone.llm.credentials import BASE_KINDS, credentials
from dropzone.llm.near_duplicates import near_duplicates
from dropzone.llm.packing import packed_pieces
from dropzone.llm.pages import article_text
from dropzone.llm.suffix_tree import text_likelihoods
from dropzone.llm.toxicity import HELD_OUT, fold, toxicity
from dropzone.llm.vectors import near_vectors
from dropzone.llm.whitening import whitened_vectors
from dropzone.sources import read_table

UNSEEN = 1  # the fold of documents that the language model doesn't learn from


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    score = toxicity(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", (fold() == HELD_OUT).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", overlap(docs, read_table(spark, root, "benchmark"))(F.col("text")).alias("found")).select("doc_id", "found.*")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences, with a checksum of their token ids."""
    pieces = packed_pieces(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def credential_findings(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all their places."""
    found = read_table(spark, root, "documents").select("doc_id", credentials(F.col("text")).alias("found"))
    base = F.filter("found", lambda f: f["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_places(base), 256).alias("base_sha256"), _places(F.col("found")).alias("spans"))


def _places(found: Column) -> Column:
    """``kind:start:end`` of every finding, comma-joined."""
    return F.concat_ws(",", F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates, and how many documents it is linked to."""
    return near_duplicates(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near duplicates, its component, and whether it is the one to keep."""
    return near_vectors(read_table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", article_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's coordinates along the leading principal components, with the same spread along each."""
    return whitened_vectors(read_table(spark, root, "embeddings"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model makes every document, and whether the document was held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = text_likelihoods(docs, docs.where(fold() != UNSEEN))
    return scored.select("doc_id", (fold() == UNSEEN).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
