"""Whitening, the conversation tree and document likelihoods against direct computations, with odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dropzone.llm import conversation_tree, suffix_tree
from dropzone.llm.conversation_tree import DoubleArray, member_digests, turn_sequences
from dropzone.llm.suffix_tree import text_likelihoods
from dropzone.llm.textflow import BATCH_BYTES, BATCH_LIMIT, small_batches
from dropzone.llm.toxicity import count_sequences
from dropzone.llm.whitening import leading_eigenpairs, whitened_vectors


@pytest.mark.parametrize("values", [np.linspace(1, 300, 300), np.r_[np.ones(150), 5, 5, 5, 5.001], np.arange(3.0), np.zeros(8), np.r_[1.0, np.zeros(30)]])
def test_leading_eigenpairs(values):
    """Spread, nearly equal, few, missing and single eigenvalues."""
    axes = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = leading_eigenpairs(lambda x: matrix @ x, len(values), 4)
    size = max(values.max(), 1.0)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-12 * size)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * size
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 7)) * [4, 3, 2, 1.5, 1, 0.5, 0.1]).tolist()
    vectors += [vectors[0], vectors[0]]
    odd = [None, [], [None] + [1.0] * 6, [float("nan")] * 7, [float("inf")] + [0.0] * 6, [1.0, 2.0], [1e30] * 7]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, component int")
    rows = sorted(whitened_vectors(table).collect())
    x = np.floor(256 * np.array(vectors))
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r.vec_id, r.component) for r in rows] == [(i, k) for i in range(len(vectors)) for k in range(1, 5)]
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected).ravel(), atol=1e-9)
    assert np.allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum())
    n, sums = len(distinct), distinct.sum(axis=0)
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).astype(int).tolist()
    assert {r.n for r in rows} == {300} and rows[0].identity_error < 1e-12


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_vectors(spark.createDataFrame([], schema)).collect() == []
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = spark.createDataFrame([(k, [float(k), 0.0]) for k in range(5)], schema)
    assert {r.component for r in whitened_vectors(line).collect()} == {1}


def test_double_array_leads_every_sequence_to_its_own_node():
    rng = np.random.default_rng(6)
    sequences = [tuple(rng.integers(0, 50, rng.integers(0, 6))) for _ in range(2000)]
    labels = np.array([label for s in sequences for label in s], dtype=np.int64)
    bounds = np.append(0, np.cumsum([len(s) for s in sequences]))
    trie = DoubleArray(labels, bounds)
    nodes = defaultdict(set)
    for k, s in enumerate(sequences):
        for d in range(len(s)):
            slot, before = trie.slots[bounds[k] + d], trie.slots[bounds[k] + d - 1] if d else 0
            assert trie.base[before] + s[d] == slot and trie.check[slot] == before and trie.depth[slot] == d + 1
            nodes[slot].add(s[: d + 1])
    assert all(len(prefixes) == 1 for prefixes in nodes.values())


def expected_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """Every beginning of the conversations, by its smallest conversation and length."""
    members, ends, leaves, saved, children = defaultdict(list), defaultdict(list), Counter(), Counter(), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return {
        (m[0], len(node)): (members[node[:-1]][0] if node else None, len(m), len(children.get(node, ())), leaves[node], saved[node],
                            sha256(",".join(map(str, ends[node])).encode()).hexdigest() if node in ends else None)
        for node, m in members.items()
    }


@pytest.mark.parametrize("shard_turns", [200_000, 40])
def test_conversation_tree(spark, monkeypatch, shard_turns):
    """Made-up conversations that often begin alike: copies, a very long one, and null or repeated turns."""
    monkeypatch.setattr(conversation_tree, "SHARD_TURNS", shard_turns)
    rng = random.Random(8)
    conversations = {c: [(rng.choice(("user", "bot")), "x" * rng.randrange(3)) for _ in range(rng.randrange(5))] for c in range(150)}
    conversations |= {c: [("user", "same"), ("bot", "answer")] for c in range(200, 260)}
    conversations[300] = [("user", f"turn {k}") for k in range(500)]
    conversations[301] = conversations[300][:400] + [("user", "")]
    rows = [(c, k or None, role, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    sequences = turn_sequences(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, key string"))
    silent = spark.createDataFrame([(c, None) for c, turns in conversations.items() if not turns], "conv_id long, turns array<struct<key: string, chars: int>>")
    sequences = sequences.unionAll(silent).cache()
    digests = {r.ends: r.ends_sha256 for r in member_digests(sequences).collect()}
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(r.ends)) for r in conversation_tree.conversation_tree(sequences).collect()}
    assert found == expected_tree(conversations)


def test_no_conversations_have_no_tree(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree.conversation_tree(turn_sequences(empty)).collect() == []


@pytest.fixture(scope="module")
def prose() -> dict[int, str | None]:
    """Made-up texts in which some words nearly always follow each other, with odd ones between them."""
    rng = random.Random(9)
    words = [f"w{k}" for k in range(40)]
    texts: dict[int, str | None] = {}
    for i in range(300):
        text = []
        while len(text) < 40:
            text += ["Über", "the", "hills"] if rng.random() < 0.3 else [rng.choice(words)]
        texts[i] = " ".join(text)
    return texts | {300: None, 301: "", 302: " \t\n", 303: "never seen words", 304: texts[0] * 300}


@pytest.mark.parametrize("block_factors", [8_000_000, 20])
def test_text_likelihoods(spark, monkeypatch, prose, block_factors):
    monkeypatch.setattr(suffix_tree, "BLOCK_FACTORS", block_factors)
    docs = spark.createDataFrame([(i, t, 0) for i, t in prose.items()] + [(5, prose[5], 1)], "doc_id long, text string, n_tokens int")
    rows = text_likelihoods(docs, docs.where("doc_id < 200")).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for i, t in prose.items()}
    counts = Counter(w for i in [*range(200), 5] for w in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    assert sorted(r.doc_id for r in rows) == sorted([*prose, 5])
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-6)
    unseen = [r for r in rows if 200 <= r.doc_id < 300]
    assert sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)


def test_texts_are_read_as_often_for_a_large_model(spark, monkeypatch, prose):
    """Once for each length of a run, and once for scoring, though the tasks hold only a few factors."""
    reads = []
    monkeypatch.setattr(suffix_tree, "BLOCK_FACTORS", 20)
    for name in ("_counts", "_scored"):
        monkeypatch.setattr(suffix_tree, name, lambda *a, read=getattr(suffix_tree, name), **k: reads.append(0) or read(*a, **k))
    docs = spark.createDataFrame(list(prose.items()), "doc_id long, text string")
    assert text_likelihoods(docs, docs).count() == len(prose)
    assert len(reads) == suffix_tree.LONGEST + 2


def test_predictions_sum_to_one(spark):
    """All texts of one made-up word out of three, of any length, and the probabilities of those that end soon."""
    rng = random.Random(1)
    learning = [(i, " ".join(rng.choices("abc", (6, 3, 1), k=rng.randrange(3)))) for i in range(400)]
    texts = [" ".join(t) for n in range(7) for t in itertools.product(("a", "b", "c", "unknown"), repeat=n)]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = text_likelihoods(asked, spark.createDataFrame(learning, "doc_id long, text string")).collect()
    assert 0.99 < sum(10**r.score for r in scores) < 1.000001


def test_without_learning_texts_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = text_likelihoods(docs, docs.where(F.lit(False))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert text_likelihoods(docs.where(F.lit(False)), docs).collect() == []


def test_counting_runs_takes_little_memory_for_any_amount_of_text():
    letters = np.random.default_rng(6).integers(97, 123, (3_000, 1_000, 7), dtype=np.uint8)  # made-up words
    letters[:, :, -1] = 32
    batch = pa.RecordBatch.from_arrays([pa.array([bytes(row).decode() for row in letters])], names=["text"])
    tracemalloc.start()
    try:
        sizes = [(b.num_rows, b.column("n").to_numpy().sum()) for b in suffix_tree.count_runs(iter([batch]), 1, None)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(n for _, n in sizes) == 3_000 * 1_001
    assert max(rows for rows, _ in sizes) <= 50_000
    assert peak < 200e6


def test_long_texts_reach_the_tasks_in_small_batches(spark, monkeypatch):
    docs = spark.range(2_000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(2_000)).alias("text"))
    with small_batches(spark):
        batches = docs.mapInArrow(lambda bs: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], names=["size"]) for b in bs), "size long")
        assert max(r.size for r in batches.collect()) < 2 * BATCH_BYTES
    limits, write = {}, suffix_tree.write_table
    monkeypatch.setattr(suffix_tree, "write_table", lambda df, path: limits.update({path.split("/")[-1]: spark.conf.get(BATCH_LIMIT, None)}) or write(df, path))
    text_likelihoods(docs, docs)
    assert {limits[name] for name in ("words", "counts-1", "counts-2", "scores")} == {str(BATCH_BYTES)}
    assert spark.conf.get(BATCH_LIMIT, None) is None


def test_counting_sequences_takes_little_memory_for_any_amount_of_text():
    letters = np.random.default_rng(5).integers(97, 123, (2_000, 2_000), dtype=np.uint8)  # made-up text
    texts = [bytes(row).decode() for row in letters]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(np.arange(len(texts)) % 2, pa.int32())], names=["text", "label"])
    tracemalloc.start()
    try:
        n = sum(b.column(c).to_numpy().sum() for b in count_sequences(iter([batch])) for c in ("toxic", "ordinary"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == letters.size
    assert peak < 120e6
