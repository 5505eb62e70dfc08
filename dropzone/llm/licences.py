"""Find the licence of every file of a source tree with DataFrame functions only.

Everything in a file that speaks of licences is compared with the headers and texts
of the common ones: whole licence files, comments at the start, paragraphs and
single sentences.  Both sides are TF-IDF vectors, joined word by word, so only
words they share cost anything.  How rare a word is comes from all passages that
are compared.  A file has the licence of its most similar passage, or the one
that an SPDX line names.  Other files inherit that of the nearest directory above
them with a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.licence_texts import templates
from dropzone.plans.output import new_run_dir, write_table

THRESHOLD = 0.6
RARE = 0.01  # words in a smaller share of the passages weigh no more, or names would outweigh everything else

SPEAKS_OF_LICENCES = r"(?i)licen[cs]|copyright|permission (?:is|to use)|redistribution and use|public domain"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]es?|copying|unlicense)(?:[-_.][\w.-]+)?$"
SPDX = r"(?i)SPDX-License-Identifier:[\s(]*([\w.+-]+?)(?:-only|-or-later|\+)?(?=[\s)*]|$)"
SENTENCE_ENDS = r"\n+|(?<=[.!?])\s+(?=\p{Lu})"
PARAGRAPH_ENDS = r"\n[^\p{L}\p{N}\n]*\n"
FIRST_CODE = r"\n(?=\s*[\p{L}_@{<(])"  # after comments whose lines all have a sign in front
COPYRIGHT_LINES = r"(?im)^.*copyright\s*(?:\(c\)|©|\d{4}).*$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _passages(path: Column, text: Column) -> Column:
    """All parts of a text that may state its licence, without names of copyright holders."""
    parts = F.concat(
        F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>")),
        F.slice(F.split(text, FIRST_CODE, 2), 1, 1),
        F.array(F.regexp_extract(text, r"(?s)/\*(.*?)\*/", 1)),
        F.split(text, PARAGRAPH_ENDS),
        F.split(text, SENTENCE_ENDS),
    )
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p.rlike(SPEAKS_OF_LICENCES)), lambda p: F.regexp_replace(p, COPYRIGHT_LINES, "")))


def stated_licences(files: DataFrame) -> DataFrame:
    """``file``, ``licence`` and ``similarity`` of each file of ``files(file, path, text)`` that states a known licence."""
    spark = files.sparkSession
    folder = new_run_dir(spark, "licences")
    text = F.col("text").cast("string")
    told = files.where(text.rlike(SPEAKS_OF_LICENCES)).select("file", text.alias("text"), F.coalesce("path", F.lit("")).alias("path"))
    named = told.select("file", F.regexp_extract("text", SPDX, 1).alias("licence"), F.lit(1.0).alias("similarity")).where("licence != ''")
    said = told.select("file", F.explode(_passages(F.col("path"), F.col("text"))).alias("said"))
    # Passages of the same words are compared once, however many files have them.
    said = said.select("file", F.array_join(_words(F.col("said")), " ").alias("said")).where("said != ''").withColumn("passage", F.xxhash64("said"))
    said = write_table(said, f"{folder}/passages")
    passages = said.groupBy("passage").agg(F.first("said").alias("said"))
    counts = passages.select("passage", F.explode(F.split("said", " ")).alias("word")).groupBy("passage", "word").agg(F.count("*").alias("n"))
    counts = write_table(counts, f"{folder}/words")
    total = passages.count()
    # Seen in all passages: 1; in RARE of them or fewer: the most.
    share = F.greatest(F.col("seen") / max(total, 1), F.lit(RARE))
    rarity = counts.groupBy("word").agg(F.count("*").alias("seen")).select("word", (1 - F.log(share)).alias("rarity"))

    known = spark.createDataFrame(list(enumerate(templates())), "template int, stated struct<licence: string, text: string>")
    known = known.select("template", "stated.licence", F.explode(_words(F.col("stated.text"))).alias("word")).groupBy("template", "licence", "word").agg(F.count("*").alias("n"))
    rarest = F.lit(1.0) - F.log(F.lit(RARE))
    known = known.join(rarity, "word", "left").withColumn("weight", F.col("n") * F.coalesce("rarity", rarest)).drop("rarity", "n")
    lengths = known.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    # The licences are a fixed list of a few thousand words.
    expected = F.broadcast(known.join(lengths, "template").select("template", "licence", "word", (F.col("weight") / F.col("length")).alias("expected")))

    weights = write_table(counts.join(rarity, "word").select("passage", "word", (F.col("n") * F.col("rarity")).alias("weight")), f"{folder}/weights")
    norms = weights.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    products = weights.join(expected, "word").groupBy("passage", "template", "licence").agg(F.sum(F.col("weight") * F.col("expected")).alias("product"))
    similar = products.join(norms, "passage").withColumn("similarity", F.col("product") / F.col("norm")).where(F.col("similarity") >= THRESHOLD)
    best = similar.groupBy("passage").agg(F.min(F.struct((-F.round("similarity", 9)).alias("far"), "licence")).alias("best"))
    compared = said.select("file", "passage").join(best, "passage").select("file", "best.licence", (-F.col("best.far")).alias("similarity"))
    # An SPDX line decides; of equally similar licences, the first by name counts.
    found = compared.withColumn("named", F.lit(1)).unionByName(named.withColumn("named", F.lit(0)))
    chosen = found.groupBy("file").agg(F.min(F.struct("named", (-F.col("similarity")).alias("far"), "licence")).alias("best"))
    return chosen.select("file", "best.licence", (-F.col("best.far")).alias("similarity"))


def _above(path: Column) -> Column:
    """All directories above a path, the nearest last; the root is the empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))


def licences(files: DataFrame) -> DataFrame:
    """Per row of ``files(path, text)``: its columns but the text, and ``licence``, ``similarity`` and ``licence_from``.

    ``licence_from`` is ``file`` for a licence that the file states, or else the
    directory it is inherited from.  Files without either have nulls, as have
    those with a null path that state none.  Null and empty texts state nothing.
    Repeated paths are handled one by one; of several licence files of a
    directory, the most similar counts.  Columns of ``files`` that are named like
    the three results are replaced by them.
    """
    kept = [F.col(c) for c in files.columns if c not in ("text", "licence", "similarity", "licence_from")]
    files = files.select(F.struct(*kept).alias("row"), "path", "text", F.xxhash64("path", "text").alias("file"))
    own = stated_licences(files)
    parent = F.array_join(F.slice(F.split("path", "/"), F.lit(1), F.size(F.split("path", "/")) - 1), "/")
    listed = files.drop("text").withColumn("directory", parent)
    granted = files.where(F.col("path").rlike(LICENCE_FILE)).select("file", parent.alias("above")).join(own, "file")
    granted = granted.groupBy("above").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "licence")).alias("best"))
    granted = granted.select("above", F.col("best.licence").alias("granted"), (-F.col("best.far")).alias("granted_similarity"))
    directories = listed.where("directory is not null").select("directory").distinct()
    steps = directories.select("directory", F.posexplode(F.array_append(_above(F.col("directory")), F.col("directory"))).alias("depth", "above"))
    nearest = steps.join(granted, "above").groupBy("directory").agg(F.max_by(F.struct("above", "granted", "granted_similarity"), "depth").alias("near"))
    found = listed.join(own.distinct(), "file", "left").join(nearest, "directory", "left")
    stated = F.col("licence").isNotNull()
    return found.select(
        "row.*",
        F.coalesce("licence", "near.granted").alias("licence"), F.coalesce("similarity", "near.granted_similarity").alias("similarity"),
        F.when(stated, "file").otherwise(F.col("near.above")).alias("licence_from"),
    )
