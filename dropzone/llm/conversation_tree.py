"""Merge conversations that begin alike into one tree, to see what a shared cache of their beginnings saves.

A node stands for a beginning: the first ``d`` turns that some conversations
have in common.

1. Every turn is turned into a short key, and each distinct sequence of keys is
   kept once.
2. The sequences are dealt to the tasks in order, so that those that begin alike
   lie together, however many they are.  Each shard of some thousands becomes a
   double-array trie: from the node at ``s``, the turn with the number ``c`` leads
   to ``BASE[s] + c``, and ``CHECK`` there holds ``s``.
3. Walking all sequences through the arrays gives the nodes.  Those beside the
   shard's first and last sequence occur in no other shard and are finished.
4. The nodes along these two may continue in other shards.  They are few, and
   their figures are merged by joins at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.plans.output import new_run_dir, write_table

SHARD_TURNS = 200_000
KEY_BYTES = 16
FREE, ROOT = -2, -1  # in CHECK

FOUND = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends long, "
    "chars long, node binary, parent binary, edge long"
)
_FOUND = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (c.split() for c in FOUND.split(", "))])


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations(conv_id, turn, role, text)``: its turns in order, each as a key and a length.

    Null turns come first; equal ones are ordered by role and by how their texts
    begin.  Null roles and texts count as empty.  Rows without a ``conv_id`` are
    left out.  Only keys are shuffled, not texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    ordered = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("head"), key.alias("key"), F.length(text).alias("chars"))
    rows = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(ordered)).alias("turns"))
    return rows.select(F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars"))).alias("turns"))


def _steps(sequences: DataFrame) -> DataFrame:
    """``conv_id``, the joined keys of its turns, and their lengths."""
    turns = F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType))
    return sequences.select("conv_id", F.unhex(F.array_join(turns["key"], "")).alias("steps"), turns["chars"].alias("chars"))


class DoubleArray:
    """A trie of number sequences in two arrays; all sequences walk through it together."""

    def __init__(self, labels: np.ndarray, bounds: np.ndarray):
        self.base = np.zeros(2 * len(labels) + 1024, dtype=np.int64)
        self.check = np.full(len(self.base), FREE, dtype=np.int64)
        self.check[0] = ROOT
        self.low = 1  # no slot before it is free
        self.slots = np.zeros(len(labels), dtype=np.int64)  # where each step leads
        self.depth = np.zeros(len(self.base), dtype=np.int64)
        kinds = int(labels.max(initial=0)) + 1
        lengths = np.diff(bounds)
        walking, at = np.arange(len(lengths)), np.zeros(len(lengths), dtype=np.int64)
        for depth in range(int(lengths.max(initial=0))):
            going = lengths[walking] > depth
            walking, at = walking[going], at[going]
            steps = bounds[walking] + depth
            new = np.unique(at * kinds + labels[steps])
            self._add(new // kinds, new % kinds, depth + 1)
            at = self.base[at] + labels[steps]
            self.slots[steps] = at

    def _add(self, parents: np.ndarray, labels: np.ndarray, depth: int) -> None:
        """Give each parent a base at which all its labels find free slots; both arrays are ordered by parent, then label."""
        heads = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(heads, len(parents)))
        for head, count in zip(heads[counts > 1], counts[counts > 1], strict=True):
            offsets = labels[head : head + count] - labels[head]
            self.base[parents[head]] = self._fit(offsets) - labels[head]
            self._take(self.base[parents[head]] + labels[head : head + count], parents[head], depth)
        single = heads[counts == 1]
        slots = self._free(len(single))
        self.base[parents[single]] = slots - labels[single]
        self._take(slots, parents[single], depth)
        while self.check[self.low] != FREE:
            self.low += 1

    def _take(self, slots: np.ndarray, parents: np.ndarray, depth: int) -> None:
        self.check[slots], self.depth[slots] = parents, depth

    def _fit(self, offsets: np.ndarray) -> int:
        """The first free slot from which all offsets are free."""
        start, width = self.low, 64
        while True:
            self._reserve(start + width + int(offsets[-1]))
            slots = start + np.flatnonzero(self.check[start : start + width] == FREE)
            for slot in slots:
                if (self.check[slot + offsets] == FREE).all():
                    return int(slot)
            start, width = start + width, 2 * width

    def _free(self, n: int) -> np.ndarray:
        width = 2 * n + 64
        while True:
            self._reserve(self.low + width)
            slots = np.flatnonzero(self.check[self.low : self.low + width] == FREE)
            if len(slots) >= n:
                return self.low + slots[:n]
            width *= 2

    def _reserve(self, size: int) -> None:
        if size >= len(self.check):
            more = size + len(self.check)
            self.base, self.depth = (np.append(x, np.zeros(more, dtype=np.int64)) for x in (self.base, self.depth))
            self.check = np.append(self.check, np.full(more, FREE, dtype=np.int64))


def _numbered(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Dense numbers for the distinct turns of a shard, in the order of their first depth, so that siblings get close numbers."""
    depth = np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))
    order = np.argsort(depth, kind="stable")
    _, first, number = np.unique(keys[order], return_index=True, return_inverse=True)
    labels = np.empty(len(keys), dtype=np.int64)
    labels[order] = np.argsort(np.argsort(first))[number]
    return labels


def _prefix_keys(steps: bytes) -> list[bytes]:
    """A key for every beginning of a sequence, the empty one first."""
    hashed = blake2b(digest_size=KEY_BYTES)
    keys = [hashed.digest()]
    for k in range(0, len(steps), KEY_BYTES):
        hashed.update(steps[k : k + KEY_BYTES])
        keys.append(hashed.digest())
    return keys


def _shard(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of some sequences that follow each other; figures of those along the first and last are partial."""
    steps = [s.as_py() for s in rows.column("steps")]
    weight, first = (rows.column(c).to_numpy() for c in ("n", "first"))
    lengths = np.array([len(s) // KEY_BYTES for s in steps], dtype=np.int64)
    bounds = np.append(0, np.cumsum(lengths))
    trie = DoubleArray(_numbered(np.frombuffer(b"".join(steps), dtype=f"V{KEY_BYTES}"), bounds), bounds)

    n, smallest, chars, ends = (np.full(len(trie.check), v, dtype=np.int64) for v in (0, np.iinfo(np.int64).max, 0, -1))
    np.add.at(n, trie.slots, np.repeat(weight, lengths))
    np.minimum.at(smallest, trie.slots, np.repeat(first, lengths))
    n[0], smallest[0] = weight.sum(), first.min()
    chars[trie.slots] = rows.column("chars").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    walks = {k: [0, *trie.slots[bounds[k] : bounds[k + 1]]] for k in (0, len(steps) - 1)}
    last = np.zeros(len(steps), dtype=np.int64)
    last[lengths > 0] = trie.slots[bounds[1:][lengths > 0] - 1]
    ends[last] = np.arange(len(steps))

    shared = np.zeros(len(trie.check), dtype=bool)
    shared[[slot for walk in walks.values() for slot in walk]] = True
    inner = np.flatnonzero((trie.check >= 0) & ~shared)
    inner = inner[np.argsort(-trie.depth[inner], kind="stable")]
    children = np.bincount(trie.check[inner], minlength=len(trie.check))
    leaves, saved = np.zeros_like(n), np.zeros_like(n)
    leaves[inner], saved[inner] = children[inner] == 0, (n[inner] - 1) * chars[inner]
    for level in np.split(inner, np.flatnonzero(np.diff(trie.depth[inner])) + 1):
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    names = {slot: key for k, walk in walks.items() for slot, key in zip(walk, _prefix_keys(steps[k]), strict=True)}
    above = trie.check[inner]
    finished = {
        "conv_id": smallest[inner], "depth": trie.depth[inner], "parent_conv_id": pa.array(smallest[above], mask=shared[above]),
        "n_convs": n[inner], "n_children": children[inner], "n_leaves": leaves[inner], "saved_tokens": saved[inner],
        "ends": pa.array(first[ends[inner]], mask=ends[inner] < 0), "parent": [names.get(slot) for slot in above],
    }
    yield pa.RecordBatch.from_pydict({f.name: finished.get(f.name, pa.nulls(len(inner), f.type)) for f in _FOUND}, schema=_FOUND)
    partial, seen = [], set()
    for k, walk in walks.items():
        for depth, slot in enumerate(walk):
            row = {"depth": depth, "chars": chars[slot], "node": names[slot], "parent": names[walk[depth - 1]] if depth else None, "edge": first[k]}
            if slot not in seen:  # both walks begin alike, but its figures count once
                row |= {"conv_id": smallest[slot], "n_convs": n[slot], "n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot]}
                row["ends"] = first[ends[slot]] if ends[slot] >= 0 else None
            seen.add(slot)
            partial.append(row)
    yield pa.RecordBatch.from_pylist(partial, schema=_FOUND)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, turns = [], 0
    for batch in batches:
        waiting.append(batch)
        turns += len(batch.column("chars").flatten()) + batch.num_rows
        if turns >= SHARD_TURNS:
            yield from _shard(pa.Table.from_batches(waiting))
            waiting, turns = [], 0
    if turns:
        yield from _shard(pa.Table.from_batches(waiting))


def _merged(partial: DataFrame) -> DataFrame:
    """Finished figures of the nodes that several shards may hold, from what each shard found along its first and last sequence.

    A node counts for all nodes above it.  They all lie on the first of the
    sequences that pass it, so the sums run upwards along these.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("parent", "depth", "chars", "ends")]
    nodes = partial.groupBy("node").agg(*sums, *same, F.min("conv_id").alias("conv_id"), F.min("edge").alias("owner"))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    nodes = nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own_leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("long")
    own_saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")
    own = nodes.select("node", "owner", own_leaves.alias("leaves"), own_saved.alias("saved"))
    upwards = Window.partitionBy("edge").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    counted = [F.sum(F.when(F.col("owner") == F.col("edge"), F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("leaves", "saved")]
    totals = partial.select("edge", "depth", "node").join(own, "node").select("node", *counted)
    totals = totals.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(above, "parent", "left")


def conversation_tree(sequences: DataFrame) -> DataFrame:
    """The nodes of the tree of all conversations in ``sequences(conv_id, turns)``, as ``turn_sequences`` makes them.

    ``conv_id`` and ``depth``: the smallest conversation that begins so, and the
    number of turns.  ``parent_conv_id``: that of the beginning one turn shorter,
    null for the root, which has no turns.  ``n_convs``: conversations that begin
    so.  ``n_children``: different next turns.  ``n_leaves``: beginnings in its
    subtree, itself included, that nothing continues.  ``saved_tokens``: characters
    that need no second processing there when beginnings are cached.  ``ends``: the
    smallest conversation of exactly these turns, null if there is none.

    Conversations without turns belong to the root only.  Null turn lists count as
    empty, and ids must not repeat.  An empty table has no nodes.
    """
    spark = sequences.sparkSession
    folder = new_run_dir(spark, "conversation-tree")
    grouped = _steps(sequences).groupBy("steps").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.first("chars").alias("chars"))
    paths = write_table(grouped, f"{folder}/paths")
    found = write_table(paths.repartitionByRange("steps").sortWithinPartitions("steps").mapInArrow(_tries, FOUND), f"{folder}/nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    merged = write_table(_merged(found.where("edge is not null")), f"{folder}/merged")
    finished = found.where("edge is null")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    joined = finished.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return merged.select(columns).unionAll(joined.select(columns)).unionAll(finished.where("parent is null").select(columns))


def member_digests(sequences: DataFrame) -> DataFrame:
    """``ends`` and ``ends_sha256``: a checksum of the ascending, comma-joined ids of all conversations of exactly the same turns.

    Ids are read in order and hashed as they come, so a group of any size takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, first, hashed = None, None, sha256()
        for batch in batches:
            done = []
            for own, conv in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if own == path:
                    hashed.update(b",%d" % conv)
                    continue
                if path is not None:
                    done.append((first, hashed.hexdigest()))
                path, first, hashed = own, conv, sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(types)], names=names)
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([hashed.hexdigest()])], names=names)

    names, types = ["ends", "ends_sha256"], [pa.int64(), pa.string()]
    members = _steps(sequences).select("conv_id", F.md5("steps").alias("path"))
    return members.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(digest, "ends long, ends_sha256 string")
