"""Score texts with a probabilistic suffix tree: a language model whose contexts are only as long as they are worth.

A node of the tree is a context, a run of up to ``LONGEST`` words, and tells which
words follow it.  A word is predicted by the longest context before it that the
tree holds:

1. Words, and runs of two and more words, are counted over all learning texts.  A
   longer run is only counted where both shorter ones in it repeat, as it can't
   repeat otherwise.
2. What follows a context is smoothed with what follows the context without its
   first word: every count gives up ``DISCOUNT``, and all runs that hardly repeat
   give up their whole count.
3. A context is kept if its predictions diverge from those of the shorter one:
   the learning texts must become more likely by ``LEAST_GAIN``.

The likelihood of a word is then a product of factors, and each run of words that
occurs in a text brings one factor, found by the hash of the run.  The factors of
common runs go to every task, as many as ``BLOCK_FACTORS``.  Rare runs hardly repeat
within a task, so their factors are joined to the texts by the run instead.  Texts
are thus read once for each length of a run and once for scoring, whatever the size
of the model, and no task ever holds more than the common part of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.textflow import mix, small_batches, text_slices, word_hashes
from dropzone.plans.output import new_run_dir, write_table

LONGEST = 2  # words of context
LEAST_COUNT = 4  # of a run of words
DISCOUNT = 0.5
LEAST_GAIN = 4.0  # natural logarithm of the likelihood ratio
BLOCK_FACTORS = 12_000_000  # that every task holds
MOST_BITS = 1 << 29  # of a bitmap that every task holds
MERGE_AT = 1_000_000  # counted runs that a task holds; merging them takes five times their memory
BATCH_ROWS = 50_000

_WORD_BYTES = np.ones(256, dtype=bool)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False
START, END = np.uint64(2), np.uint64(4)  # word hashes are odd
_PIECE_BITS = 15  # places in one aggregated bitmap, as a power of two


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as hashes, each text between a start and an end, and the bounds by text."""
    words = word_hashes(texts, _WORD_BYTES)
    text = np.arange(len(texts))
    out = np.full(len(words.hashes) + 2 * len(texts), END, dtype=np.uint64)
    bounds = words.bounds + 2 * np.arange(len(texts) + 1)
    out[np.arange(len(words.hashes)) + 2 * np.repeat(text, words.counts) + 1] = words.hashes
    out[bounds[:-1]] = START
    return out, bounds


def longer(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of each run with one more word."""
    return mix(runs * np.uint64(0x9E3779B97F4A7C15) + words)


def runs_at(words: np.ndarray, bounds: np.ndarray, longest: int = LONGEST) -> list[np.ndarray]:
    """For every length up to ``longest`` after the first word, the hash of the run of words that ends at each place; 0 where the text has begun later."""
    runs = [words]
    for length in range(1, longest + 1):
        run = np.zeros_like(words)
        run[1:] = longer(runs[-1][:-1], words[1:])
        for k in range(length):
            at = bounds[:-1] + k
            run[at[at < bounds[1:]]] = 0
        runs.append(run)
    return runs


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each different one begins in it."""
    order = np.argsort(keys)
    return order, np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order


class Marks:
    """A bitmap of keys: which keys a table may hold, and which it surely doesn't.

    Where a table outgrows the bitmap, more keys seem to be in it.
    """

    def __init__(self, keys: DataFrame, size: int):
        self.power = min(max(_PIECE_BITS, (16 * size).bit_length()), MOST_BITS.bit_length() - 1)
        slot = F.shiftrightunsigned("key", 64 - self.power)
        piece, place = F.shiftright(slot, _PIECE_BITS), slot.bitwiseAND((1 << _PIECE_BITS) - 1)
        pieces = keys.select(piece.alias("piece"), place.alias("place")).groupBy("piece").agg(F.bitmap_construct_agg("place").alias("bits")).toArrow()
        self.bits = np.zeros((1 << self.power - _PIECE_BITS, 1 << _PIECE_BITS - 3), dtype=np.uint8)
        for piece, bits in zip(pieces.column("piece").to_pylist(), pieces.column("bits"), strict=True):
            self.bits[piece] = np.frombuffer(bits.as_buffer(), dtype=np.uint8)
        self.bits = self.bits.ravel()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.power)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Factors:
    """Keys with the columns ``values``, looked up by whole arrays."""

    def __init__(self, table: DataFrame, *values: str):
        rows = table.select("key", *values).orderBy("key").toArrow()
        self.keys, *self.values = (rows.column(c).to_numpy() for c in ("key", *values))

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """Which keys are there, and their values, 0 for the others; equal keys are looked up once."""
        if not len(self.keys):
            return [np.zeros(len(keys), dtype=bool), *(np.zeros(len(keys), dtype=v.dtype) for v in self.values)]
        keys = keys.view(np.int64)
        order, heads = distinct(keys)
        kinds, sizes = keys[order[heads]], np.diff(np.append(heads, len(keys)))
        at = np.minimum(np.searchsorted(self.keys, kinds), len(self.keys) - 1)
        there = self.keys[at] == kinds
        found = []
        for column in (there, *(np.where(there, v[at], v.dtype.type(0)) for v in self.values)):
            found.append(np.empty(len(keys), dtype=column.dtype))
            found[-1][order] = np.repeat(column, sizes)
        return found


def _level(n: str = "n") -> Column:
    return F.floor(4 * F.log2(n))


def _common_level(tree: DataFrame) -> int:
    """The least level of frequency from which on ``tree`` has no more than ``BLOCK_FACTORS`` rows."""
    held, least = 0, None
    for level, rows in tree.groupBy(_level().alias("level")).count().orderBy(F.desc("level")).collect():
        held += rows
        if held > BLOCK_FACTORS:
            return level + 1
        least = level
    return least or 0


def _merged(found: list[np.ndarray]) -> np.ndarray:
    """Rows of run, context, word and count, with each run once."""
    table = np.concatenate(found, axis=1)
    order, heads = distinct(table[0])
    return np.concatenate([table[:3, order[heads]], np.add.reduceat(table[3][order], heads)[None]]) if len(heads) else table


def _batches_of(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, table.shape[1], BATCH_ROWS):
        columns = table[1:, start : start + BATCH_ROWS].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["context", "word", "n"])


def count_runs(batches: Iterator[pa.RecordBatch], length: int, repeated: Marks | None) -> Iterator[pa.RecordBatch]:
    """Count each ``word`` after each ``context`` of ``length`` words in batches of ``text``; a run may come several times, as memory stays bounded."""
    found, size = [], 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            runs = runs_at(*symbols(part.column("text")), length)
            run, context = runs[length], np.append(np.uint64(0), runs[length - 1][:-1]) if length else np.zeros_like(runs[0])
            chosen = run != 0
            if repeated is not None:
                repeats = repeated.may_hold(runs[length - 1])
                chosen[1:] &= repeats[:-1] & repeats[1:]
            run, context, word = run[chosen], context[chosen], runs[0][chosen]
            found.append(_merged([np.stack([run, context, word, np.ones_like(run)])]))
            size += found[-1].shape[1]
            if size > MERGE_AT:
                found = [_merged(found)]
                size = found[0].shape[1]
                if size > MERGE_AT // 2:
                    yield from _batches_of(found.pop())
                    size = 0
    if found:
        yield from _batches_of(_merged(found))


def _counts(texts: DataFrame, length: int, repeated: Marks | None) -> DataFrame:
    """How often each ``word`` follows each ``context`` of ``length`` words in each task's texts.

    ``repeated`` marks the repeated runs of ``length`` words. Runs with others in them are left out, but for a few.
    """
    shared = texts.sparkSession.sparkContext.broadcast(repeated)
    return texts.mapInArrow(lambda batches: count_runs(batches, length, shared.value), "context long, word long, n long")


def _summed(counted: DataFrame, least: int) -> DataFrame:
    """The counts of all tasks added up, where they reach ``least``; equal runs follow each other, so no more than a batch is held."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["run", "context", "word", "n"]
        open_ = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([open_, np.stack([batch.column(c).to_numpy() for c in names])], axis=1)
            if not rows.shape[1]:
                continue
            heads = np.flatnonzero(np.append(True, np.diff(rows[0]) != 0))
            rows = np.concatenate([rows[:3, heads], np.add.reduceat(rows[3], heads)[None]])
            open_ = rows[:, -1:]
            done = rows[1:, :-1][:, rows[3, :-1] >= least]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in done], names=names[1:])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in open_[1:, open_[3] >= least]], names=names[1:])

    dealt = counted.repartition("context", "word").select(F.xxhash64("context", "word").alias("run"), "context", "word", "n")
    return dealt.sortWithinPartitions("run").mapInArrow(add, "context long, word long, n long")


def _named(counted: DataFrame) -> DataFrame:
    """Add the hash of each run, ``key``, and that of the run without its first word, ``suffix``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))
            shorter = batch.column("shorter")
            suffix = np.where(shorter.is_valid(), longer(shorter.fill_null(0).to_numpy().view(np.uint64), word), word)
            added = [pa.array(x.view(np.int64)) for x in (longer(context, word), suffix)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *added], names=[*names, "key", "suffix"])

    names = ["context", "n", "total"]
    return counted.mapInArrow(name, "context long, n long, total long, key long, suffix long")


def _grown(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """The runs one word longer than those of ``shorter``, with their likelihoods and whether the context before the last word is kept."""
    shorter = shorter.where(F.col("n") >= LEAST_COUNT)  # parts of a run occur as often as the run at least
    contexts = shorter.select(F.col("key").alias("context"), F.col("n").alias("total"), F.col("suffix").alias("shorter"))
    backed = shorter.select(F.col("key").alias("suffix"), F.col("likelihood").alias("backed"))
    runs = _named(counted.join(contexts, "context").select("context", "word", "n", "total", "shorter")).join(backed, "suffix")
    siblings = Window.partitionBy("context")
    runs = runs.withColumns({"spare": 1 - F.sum(F.col("n") - DISCOUNT).over(siblings) / F.col("total"), "others": F.col("total") - F.sum("n").over(siblings)})
    runs = runs.withColumn("own", F.log((F.col("n") - DISCOUNT) / F.col("total") + F.col("spare") * F.exp("backed")))
    gain = F.sum(F.col("n") * (F.col("own") - F.col("backed"))).over(siblings) + F.col("others") * F.log("spare")
    runs = runs.withColumn("kept", gain >= LEAST_GAIN)
    return runs.select("key", "n", "suffix", "context", "total", "kept", "spare", "backed", "own", F.when(F.col("kept"), F.col("own")).otherwise(F.col("backed")).alias("likelihood"))


def text_likelihoods(docs: DataFrame, learning: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: how likely the model of the texts in ``learning(text)`` makes it.

    ``n_tokens``: its words and its end.  ``n_known``: those that a learning text
    holds.  ``train_tokens``: all in the learning texts.  ``base_score``: log10 of
    the likelihood by the words' frequencies alone.  ``score``: that by the suffix
    tree.

    Null and empty texts have only an end.  Without learning texts nothing is
    known, and both scores are 0.  Repeated rows are learnt from and returned as
    often as they occur.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "suffix-tree")
    texts = learning.select(F.col("text").cast("string"))
    with small_batches(spark):
        words = write_table(_summed(_counts(texts, 0, None), 1), f"{folder}/words")
    total, kinds = words.where(F.col("word") != int(START)).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + 0.5 * (kinds + 1)
    runs = words.select(F.col("word").alias("key"), "n", F.lit(None).cast("long").alias("suffix"), F.log((F.col("n") + 0.5) / scale).alias("likelihood"))

    none = F.lit(0).cast("long").alias("count")
    factors = [words.where(F.col("word") != int(START)).select(F.col("word").alias("key"), "n", F.col("n").alias("count"), F.lit(0.0).cast("float").alias("gain"))]
    for length in range(1, LONGEST + 1):
        repeated = runs.where(F.col("n") >= LEAST_COUNT).select("key")
        marks = Marks(repeated, repeated.count())
        with small_batches(spark):
            counted = write_table(_summed(_counts(texts, length, marks), LEAST_COUNT), f"{folder}/counts-{length}")
        runs = write_table(_grown(counted, runs), f"{folder}/runs-{length}")
        kept = runs.where("kept")
        factors.append(kept.select("key", "n", none, (F.col("own") - F.col("backed") - F.log("spare")).cast("float").alias("gain")))
        # What a context takes from all words after it is due wherever the context occurs.
        factors.append(kept.groupBy(F.col("context").alias("key")).agg(F.max("total").alias("n"), F.max(none).alias("count"), F.max(F.log("spare").cast("float")).alias("gain")))
    tree = reduce(DataFrame.unionAll, factors).groupBy("key").agg(F.max("n").alias("n"), F.sum("count").alias("count"), F.sum("gain").alias("gain"))
    tree = write_table(tree, f"{folder}/factors")

    least = _common_level(tree)
    common, rare = tree.where(_level() >= least), tree.where(_level() < least).select("key", "count", "gain")
    n_rare = rare.count()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    word = (F.col("count") > 0) | (F.col("key") == int(START))
    held = Factors(common.where(word), "count", "gain"), Factors(common.where(~word), "gain")
    with small_batches(spark):
        scored = write_table(_scored(rows, *held, Marks(rare, n_rare) if n_rare else None, float(scale)), f"{folder}/scores")
    if n_rare:
        found = scored.select("row", F.explode("rare").alias("key")).join(rare, "key").groupBy("row").agg(
            F.count_if(F.col("count") > 0).alias("more_known"), F.sum(F.log10(2 * F.col("count") + 1)).alias("more_base"), F.sum("gain").alias("more_gained")
        )
        more = {c: F.col(c) + F.coalesce(f"more_{of}", F.lit(0)) for c, of in (("n_known", "known"), ("base_score", "base"), ("gained", "gained"))}
        scored = scored.join(found, "row", "left").withColumns(more)
    score = F.col("base_score") + F.col("gained") / F.log(F.lit(10.0))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", score.alias("score"))


def _scored(rows: DataFrame, words: Factors, runs: Factors, rare: Marks | None, scale: float) -> DataFrame:
    """What the common words and runs make of every text, and in ``rare`` the keys of all others that ``rare`` may hold.

    ``gained`` is a natural logarithm, ``base_score`` takes words that are not found as unknown.
    """
    shared = rows.sparkSession.sparkContext.broadcast((words, runs, rare))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs, rare = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                symbol, bounds = symbols(part.column("text"))
                keys = runs_at(symbol, bounds)
                there, counts, gained = words.find(symbol)
                missing = [~there]
                for run in keys[1:]:
                    there, gain = runs.find(run)
                    gained += gain
                    missing.append(~there & (run != 0))
                base = np.where(symbol != START, np.log10((counts + 0.5) / scale), 0.0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in ((counts > 0).astype(np.int64), base, gained)]
                asked, ends = np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int32)
                if rare is not None:
                    chosen = np.stack([m & rare.may_hold(k) for m, k in zip(missing, keys, strict=True)], axis=1)
                    asked = np.stack(keys, axis=1)[chosen]
                    ends = np.append(0, np.cumsum(chosen.sum(axis=1)))[bounds].astype(np.int32)
                columns = [part.column("row"), part.column("doc_id"), pa.array(np.diff(bounds) - 1), *map(pa.array, sums)]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(asked.view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_tokens", "n_known", "base_score", "gained", "rare"])

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(score, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, gained double, rare array<long>")
