"""Vectorised text handling on Arrow batches: bounded slices, word hashes and word shingles.

Operators that need every word of every text run over Arrow batches, which
``small_batches`` keeps to a few megabytes whatever the length of the texts.  A batch
is cut into slices of a fifth of a megabyte of text, so memory stays the same for any
table; the words of a slice are then found and hashed with whole-array
operations on its UTF-8 bytes, without a Python object per word.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with
ASCII letters in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 200_000  # whole-array operations take up to a hundred times as much memory
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000  # a task holds a batch several times while it hands it over

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[0x30:0x3A] = _IS_WORD[0x61:0x7B] = _IS_WORD[0x80:] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    v = values ^ (values >> np.uint64(32))
    v = v * np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    return v ^ (v >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, modulo 2**64."""
    out = np.full(n, _MULTIPLIER, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside the block hand over about ``BATCH_BYTES`` at once, unless the session has a limit of its own.

    Otherwise a batch has ten thousand texts, however long they are.
    """
    if spark.conf.get(BATCH_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_LIMIT)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch holding about ``limit`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each text starts (one more entry for the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Hashes of all words of some texts, in order; words of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = _IS_WORD) -> Words:
    """Find and hash the words of every text, the longest runs of ``word_bytes`` (a flag for each byte)."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]  # a text ends the word before it
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), bounds)
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    terms = (data[at].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(terms, first)) | np.uint64(1), bounds)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their bounds by text.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n, bounds = len(words.hashes), words.bounds
    padded = np.append(words.hashes, np.zeros(size, dtype=np.uint64))
    ends = np.repeat(bounds[1:], words.counts)
    place = np.arange(n)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(powers(size)):
        total += np.where(place + k < ends, padded[k : k + n], np.uint64(0)) * factor
    begins = np.repeat(bounds[:-1], words.counts)
    valid = (place + size <= ends) | (place == begins)
    counts = np.concatenate([[0], np.cumsum(valid)])
    return mix(total[valid]), counts[bounds]
