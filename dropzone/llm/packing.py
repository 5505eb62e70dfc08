"""Cut tokenised documents into training sequences of equal length and similar attention cost.

A document's cost in a sequence is estimated as ``length + length**2 / capacity``:
linear work per token plus attention within the piece.  Whole stretches of
``capacity`` tokens fill sequences of their own.  The remaining tails are placed
in descending order of cost, each into the cheapest sequence that still has room;
only when none has, the tail is cut and fills the roomiest ones.  Sequences are
therefore full.  What a partition has left at its end goes into sequences whose
lengths are powers of two, so nothing is padded.

Each partition packs its own documents in blocks, without a shuffle and in
bounded memory, and a lost partition is simply packed again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dropzone.llm.textflow import text_slices

CAPACITY = 1024
END_OF_DOCUMENT = 0
BLOCK_SEQUENCES = 512
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
LONG = 10_000
_LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{LONG},}}+")  # the ASCII separators are no white space to the encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_pair_encoding(path: str) -> Callable[[str], np.ndarray]:
    """The encoding function of a rank file (one base64 token and its id per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(text: str) -> np.ndarray:
        if len(text) < LONG:
            return encoding.encode_to_numpy(text, allowed_special="all")
        # A token never goes beyond the last but one character of a run of white space.  Cutting
        # there leaves long runs at the end of a part, where the pattern needs no backtracking.
        cuts = [m.end() - 1 for m in _LONG_SPACE.finditer(text) if m.end() < len(text)]
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
        return np.concatenate([encoding.encode_to_numpy(p, allowed_special="all") for p in parts])

    return encode


def place_tails(lengths: np.ndarray, capacities: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
    """Fill sequences with tails: (tail, start in the tail, length, sequence, offset) per piece, and tokens placed per tail.

    The capacities add up to no more than the lengths, and every sequence gets full.
    """
    room, cost = capacities.astype(np.int64), np.zeros(len(capacities))
    pieces, placed = [], np.zeros(len(lengths), dtype=np.int64)
    left = int(room.sum())
    for tail in np.argsort(-lengths, kind="stable"):
        size = int(lengths[tail])
        while placed[tail] < size and left:
            part = size - int(placed[tail])
            fits = room >= part
            k = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            part = min(part, int(room[k]))
            pieces.append((int(tail), int(placed[tail]), part, k, int(capacities[k] - room[k])))
            room[k] -= part
            left -= part
            placed[tail] += part
            cost[k] += part + part * part / CAPACITY
    return pieces, placed


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``docs`` needs an integer id column and a text column; others are ignored.
    Every row is a document of its own, also where ids repeat or are null; a
    null or empty text has only the closing id 0.  ``ids`` holds little-endian
    unsigned 32-bit ids.  An empty table gives no rows.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR and must be readable by
    the executors.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoding(path)
        next_sequence = TaskContext.get().partitionId() << 40
        tails: list[tuple[int | None, int, np.ndarray, int]] = []  # document, start, ids, tokens of the document
        rows: list[tuple] = []
        waiting = 0

        def fill(capacities: np.ndarray) -> None:
            nonlocal tails, next_sequence
            pieces, placed = place_tails(np.array([len(t[2]) for t in tails]), capacities)
            for tail, start, length, k, offset in pieces:
                doc, before, ids, total = tails[tail]
                rows.append((doc, before + start, length, ids[start : start + length].tobytes(), total, next_sequence + k, offset))
            next_sequence += len(capacities)
            tails = [(d, b + int(p), ids[p:], n) for (d, b, ids, n), p in zip(tails, placed, strict=True) if p < len(ids)]

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for part in text_slices(batch, "text"):
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), END_OF_DOCUMENT).astype("<u4")
                    whole = len(ids) - len(ids) % CAPACITY
                    for start in range(0, whole, CAPACITY):
                        rows.append((doc, start, CAPACITY, ids[start : start + CAPACITY].tobytes(), len(ids), next_sequence, 0))
                        next_sequence += 1
                    if whole < len(ids):
                        tails.append((doc, whole, ids[whole:], len(ids)))
                        waiting += len(ids) - whole
                    if waiting >= BLOCK_SEQUENCES * CAPACITY:
                        fill(np.full(BLOCK_SEQUENCES, CAPACITY))
                        waiting = sum(len(t[2]) for t in tails)
                yield flushed()
        whole, rest = divmod(waiting, CAPACITY)
        fill(np.array([CAPACITY] * whole + [1 << k for k in reversed(range(10)) if rest >> k & 1], dtype=np.int64))
        yield flushed()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]
    chosen = docs.selectExpr(f"cast(`{id_column}` as long) as doc_id", f"cast(`{text_column}` as string) as text")
    return chosen.mapInArrow(pack, PIECES)
