"""Find benchmark passages in training documents with suffix arrays, and remove the documents that hold them.

The documents are cut into shards of a few megabytes.  Each shard gets a suffix
array: the word positions of its texts, sorted by the words that follow.  Every
suffix of every benchmark item is then located in it by binary search, which
gives all places where its first ten words occur.  Runs of neighbouring places
are joined to the longest verbatim matches.

Positions whose first two words begin no benchmark suffix cannot match and are
left out of the array, so that sorting costs little on clean text.

The benchmark is sent to the tasks in blocks of bounded size.  A benchmark of
several blocks is searched block after block in the same pass over the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.textflow import mix, text_slices, word_hashes

WINDOW = 10
BLOCK_BYTES = 4_000_000  # of benchmark text; its windows take about sixteen times as much memory in every task

OVERLAP = "struct<n_words:long,n_hit:long,matches:array<struct<item_id:long,start:long,length:long>>>"
_PAIR = np.uint64(0xA24BAED4963EE407)
_SLOTS = 1 << 20
_PLACES = 1_000_000  # places looked at together


@dataclass
class TestSuffixes:
    """Windows of benchmark items: the words of each (zeros after its end), its length, item and place in the item."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    places: np.ndarray
    first_words: np.ndarray  # which slots of hashed first words (pairs, where the window has two) occur
    first_pairs: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(_SLOTS)).astype(np.int64)


def windows_at(hashes: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``WINDOW`` words from each place on, with zeros beyond the end of its text."""
    at = places[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(0))


def test_suffixes(items: pa.Table) -> TestSuffixes:
    """All windows of ten words of the items; an item of fewer words, but not none, is one window."""
    words = word_hashes(items.column("text").combine_chunks())
    ends, begins = np.repeat(words.bounds[1:], words.counts), np.repeat(words.bounds[:-1], words.counts)
    place = np.arange(len(words.hashes))
    chosen = np.flatnonzero((place + WINDOW <= ends) | (place == begins))
    rows = windows_at(words.hashes, ends[chosen], chosen)
    ids = np.repeat(items.column("item_id").to_numpy(), words.counts)
    lengths = np.minimum(ends[chosen] - chosen, WINDOW)
    first_words, first_pairs = np.zeros(_SLOTS, dtype=bool), np.zeros(_SLOTS, dtype=bool)
    first_words[_slots(rows[lengths == 1, 0])] = True
    pairs = rows[lengths > 1]
    first_pairs[_slots(pairs[:, 0] * _PAIR + pairs[:, 1])] = True
    return TestSuffixes(rows, lengths, ids[chosen], (chosen - begins[chosen]).astype(np.int64), first_words, first_pairs)


def _search(suffixes: np.ndarray, tests: TestSuffixes, after: bool) -> np.ndarray:
    """For every test window, the first sorted suffix that is not before it (with ``after``: that is beyond all that begin with it)."""
    low = np.zeros(len(tests.words), dtype=np.int64)
    high = np.full(len(tests.words), len(suffixes))
    counted = np.arange(WINDOW) < tests.lengths[:, None]
    rows = np.arange(len(tests.words))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = suffixes[np.minimum(middle, len(suffixes) - 1)]
        differs = (found != tests.words) & counted
        first = differs.argmax(axis=1)
        before = np.where(differs[rows, first], found[rows, first] < tests.words[rows, first], after)
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def longest_matches(hashes: np.ndarray, bounds: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start in the shard, length in words and item of every longest verbatim match of a window or more."""
    none = np.zeros(0, dtype=np.int64)
    if not len(hashes) or not len(tests.words):
        return none, none, none
    ends = np.repeat(bounds[1:], np.diff(bounds))
    place = np.arange(len(hashes))
    following = np.where(place + 1 < ends, np.append(hashes[1:], np.uint64(0)), np.uint64(0))
    possible = tests.first_pairs[_slots(hashes * _PAIR + following)] | tests.first_words[_slots(hashes)]
    places = np.flatnonzero(possible)
    if not len(places):
        return none, none, none
    suffixes = windows_at(hashes, ends[places], places)
    order = np.lexsort(suffixes.T[::-1])
    suffixes, places = suffixes[order], places[order]
    low, high = _search(suffixes, tests, False), _search(suffixes, tests, True)
    counts = high - low
    chunks = np.cumsum(counts) // _PLACES
    cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(counts)]
    runs = np.zeros((5, 0), dtype=np.int64)
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        n = counts[begin:end]
        test = np.repeat(np.arange(begin, end), n)
        start = places[np.arange(len(test)) - np.repeat(np.cumsum(n) - n, n) + low[test]]
        found = np.stack([tests.items[test], start - tests.places[test], start, start, start + tests.lengths[test]])
        runs = _joined(np.concatenate([runs, found], axis=1))
    item, _, first, _, stop = runs
    return first, stop - first, item


def _joined(runs: np.ndarray) -> np.ndarray:
    """Join runs of windows that follow each other on one diagonal of text and item.

    A run has five rows: item, diagonal, starts of its first and last window, and its end.
    """
    if not runs.shape[1]:
        return runs
    runs = runs[:, np.lexsort(runs[2::-1])]
    item, diagonal, first, last, _ = runs
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1])
    offset = np.cumsum(new) * (last.max() + 2)
    reached = np.maximum.accumulate(last + offset) - offset  # repeated items give runs within others
    new[1:] |= first[1:] > reached[:-1] + 1
    at = np.flatnonzero(new)
    return np.concatenate([runs[:3, at], np.maximum.reduceat(runs[3:], at, axis=1)])


def overlap(docs: DataFrame, benchmark: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column of ``docs``: its number of words, how many lie in matches, and its longest matches.

    ``benchmark`` needs ``item_id`` and ``text``; its rows without either are
    ignored, and repeated rows are searched one by one.  Null and empty texts
    have no words and match nothing.  An empty benchmark gives no matches.
    ``start`` counts the words of the text from 0.
    """
    items = benchmark.selectExpr("cast(item_id as long) as item_id", "cast(text as string) as text").where("text is not null and item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    context = docs.sparkSession.sparkContext
    searches = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        searches.append(_search_function(context.broadcast(test_suffixes(part.toArrow()))))

    def found(text: Column) -> Column:
        result = F.lit(None).cast(OVERLAP)
        for search in searches:
            result = search(text, result)
        return result

    return found


def _search_function(tests: Broadcast):
    """Adds the matches of one block of the benchmark to those found before."""

    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts, before], names=["text", "before"]), "text"):
            words = word_hashes(part.column("text"))
            start, length, item = longest_matches(words.hashes, words.bounds, tests.value)
            doc = np.searchsorted(words.bounds, start, side="right") - 1
            matches = [b["matches"] if b else [] for b in part.column("before").to_pylist()]
            for d, s, n, i in zip(doc.tolist(), (start - words.bounds[doc]).tolist(), length.tolist(), item.tolist(), strict=True):
                matches[d].append({"item_id": i, "start": s, "length": n})
            rows += [{"n_words": n, "n_hit": _covered(m), "matches": m} for n, m in zip(words.counts.tolist(), matches, strict=True)]
        return pa.array(rows, before.type)

    return F.arrow_udf(search, OVERLAP)


def _covered(matches: list[dict]) -> int:
    """How many words lie inside at least one match."""
    total = end = 0
    for start, length in sorted((m["start"], m["length"]) for m in matches):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage."""
    return docs.where(overlap(docs, benchmark)(F.col("text"))["n_hit"] == 0)
