"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Every text gets MinHash values.  Texts with the same shingles form one set,
   which stands for all its copies from then on.
2. Sets that agree in all values of a band are tied to the smallest set of that
   bucket; the connected components of these ties hold all candidates.  A pair at
   the threshold shares no band with a probability of 6 in 100,000.
3. Within a component, pairs are compared by their MinHash values a few at a time.
   A pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold, under a uniform prior, falls below ``TOLERANCE``.
4. The remaining pairs are verified on their exact shingles.

A component of many sets is cut into blocks that are compared pair by pair in
tasks of bounded size.  Links are counted where they are found: a group of
thousands of variants adds one row per document to later steps, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.links import FOUND, components, found_links, linked_nodes
from dropzone.llm.marks import with_mark
from dropzone.llm.textflow import mix, shingle_hashes, text_slices, word_hashes
from dropzone.plans.output import new_run_dir, write_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 32, 6
STEP = 32  # MinHash values compared at a time
TOLERANCE = 1e-6
BLOCK_SETS, BLOCK_SHINGLES = 512, 1_000_000

_HASHES = BANDS * BAND_VALUES
_FACTORS, _SHIFTS = np.random.default_rng(5).integers(0, 1 << 32, (2, _HASHES), dtype=np.uint32) | np.uint32(1)


def minhash_values(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of MinHash values per text; texts without shingles have the largest values."""
    values = np.full((len(bounds) - 1, _HASHES), 0xFFFFFFFF, dtype=np.uint32)
    filled = bounds[:-1] < bounds[1:]
    if filled.any():
        short, starts = (shingles >> np.uint64(32)).astype(np.uint32), bounds[:-1][filled]
        for k in range(_HASHES):
            values[filled, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], starts)
    return values


def least_matches(compared: int) -> int:
    """The fewest agreeing values of so many at which a pair may still reach the threshold.

    After m of n agree, the similarity has a Beta(m + 1, n - m + 1) posterior; its
    tail above t is the chance of at most m successes in n + 1 trials of chance t.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (compared + 1 - m)
        if tail >= TOLERANCE:
            return m
    return compared


_NEEDED = [least_matches(n) for n in range(STEP, _HASHES + 1, STEP)]


def likely_pairs(values: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may reach the threshold; rows of sides -1 and 1 are only paired across, also if one side is empty."""
    n = len(values)
    lefts, rights = [], []
    for start in range(0, n, 64):
        left, right = np.triu_indices(n - start, 1) if n - start <= 64 else np.nonzero(np.arange(start, min(start + 64, n))[:, None] < np.arange(start, n))
        left, right = left + start, right + start
        if side.any():
            left, right = left[across := side[left] != side[right]], right[across]
        matches = np.zeros(len(left), dtype=np.int64)
        for k, needed in enumerate(_NEEDED):
            part = values[:, k * STEP : (k + 1) * STEP]
            matches += (part[left] == part[right]).sum(axis=1)
            alive = matches >= needed
            left, right, matches = left[alive], right[alive], matches[alive]
        lefts.append(left)
        rights.append(right)
        if n - start <= 64:
            break
    return np.concatenate(lefts), np.concatenate(rights)


def similar_pairs(shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs of texts reach the threshold exactly."""
    n = len(bounds) - 1
    codes, code = np.unique(shingles, return_inverse=True)
    member = np.unique(code * n + np.repeat(np.arange(n), np.diff(bounds)))  # each shingle once per text
    code, text = member // n, member % n
    sizes = np.bincount(text, minlength=n)
    code, text = code[shared := np.bincount(code)[code] > 1], text[shared]
    _, code = np.unique(code, return_inverse=True)
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(code.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(code, [start, start + 4096])
        held = np.zeros((n, min(4096, int(code[high - 1]) - start + 1)), dtype=np.float32)
        held[text[low:high], code[low:high] - start] = 1
        common += held @ held.T
    both = common[left, right].astype(np.float64)
    return both >= THRESHOLD * (sizes[left] + sizes[right] - both) - 1e-9


def text_signatures(docs: DataFrame) -> DataFrame:
    """Per document: a hash of its shingles, their number, and a key for each band of its MinHash values; null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, bounds = shingle_hashes(word_hashes(part.column("text")), SHINGLE_WORDS)
                sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
                bands = minhash_values(shingles, bounds).astype(np.uint64).reshape(-1, BANDS, BAND_VALUES)
                keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
                for k in range(BAND_VALUES):
                    keys = mix(keys * np.uint64(31) + bands[:, :, k])
                empty = np.diff(bounds) == 0
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64))
                same = pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), mask=empty)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), same, pa.array(np.diff(bounds)), lists], names=["doc_id", "same", "size", "bands"])

    chosen = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return chosen.mapInArrow(sign, "doc_id long, same long, size long, bands array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the links within each tile; the rows of a tile follow each other."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, at = np.unique(rows.column("node").to_numpy(), return_index=True)
        rows = rows.take(at)
        shingles, bounds = shingle_hashes(word_hashes(rows.column("text").combine_chunks()), SHINGLE_WORDS)
        left, right = likely_pairs(minhash_values(shingles, bounds), rows.column("side").to_numpy())
        if len(left):
            similar = similar_pairs(shingles, bounds, left, right)
            left, right = left[similar], right[similar]
        return found_links(ids, rows.column("copies").to_numpy(), left, right)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start == end:
                continue
            if waiting and waiting[-1].column("tile")[0].as_py() != tiles[start]:
                yield links(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def candidate_tiles(sets: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The texts of all candidate sets, dealt to tiles: pairs of blocks of one component; other texts are not shuffled."""
    keys = sets.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    ties = keys.join(buckets, "key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    candidates = components(ties).join(sets.select("node", "copies", "size"), "node")
    blocks = candidates.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = candidates.join(blocks, "component").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.signum(F.col("block") - F.col("other")).cast("int")  # 0 in tiles of a single block
    dealt = write_table(dealt.select("node", "copies", F.xxhash64("component", low, high).alias("tile"), side.alias("side")), f"{folder}/tiles")
    texts = docs.selectExpr("cast(doc_id as long) as node", "cast(text as string) as text")
    texts = with_mark(texts, "node", dealt).where("marked")
    return dealt.join(texts, "node").select("tile", "node", "copies", "side", "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id that can be reached over links, ``n_links``
    the number of other rows linked directly, copies included.  Texts of fewer
    than five words, but not none, have one shingle of all their words.  Null
    texts and texts without words link with nothing.  Repeated rows are copies
    of each other.  Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    signed = write_table(text_signatures(docs), f"{folder}/signatures")
    grouped = signed.where("same is not null and doc_id is not null").groupBy("same")
    sets = write_table(grouped.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")), f"{folder}/sets")
    tiles = candidate_tiles(sets, docs, folder)
    found = linked_nodes(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare, FOUND))
    classes = sets.select("same", "node", "copies").join(found, "node", "left")
    return signed.select("doc_id", "same").join(classes, "same", "left").select(
        "doc_id",
        F.coalesce("component", "node", "doc_id").alias("class_id"),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one with the smallest id.

    Of repeated rows, with the same id and text, one stays.  Texts of a class
    that share its smallest id but differ all stay, as do those without an id.
    """
    stays = F.col("class_id").eqNullSafe(F.col("doc_id"))
    rows = near_duplicates(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.count_if(stays).alias("_kept"))
    # Most rows are the only one of their id and stay; only the others are looked up, and moved for it.
    open_ = write_table(rows.where("_kept != 1"), new_run_dir(docs.sparkSession, "open-documents"))
    marked = with_mark(docs.withColumn("_id", F.col("doc_id").cast("long")), "_id", open_)
    settled = marked.where("not marked").select(*docs.columns)
    found = marked.where("marked").join(open_, marked["_id"].eqNullSafe(open_["_id"]), "left").where("coalesce(_kept, 1) > 0").select(*docs.columns)
    return settled.unionAll(found if open_.where("_kept > 1").isEmpty() else found.dropDuplicates(["doc_id", "text"]))
