"""Near duplicates of texts and vectors against all pairs, with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dropzone.llm.links import components
from dropzone.llm.near_duplicates import near_duplicates, without_near_duplicates
from dropzone.llm.vectors import near_vectors

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ba", "de", "fi", "go", "hu", "ja", "ke", "la")]


def expected_classes(linked: dict[int, set[int]]) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of every node."""
    result = {}
    for start in linked:
        seen, waiting = {start}, [start]
        while waiting:
            for other in linked[waiting.pop()] - seen:
                seen.add(other)
                waiting.append(other)
        result[start] = (len(linked[start]), min(seen))
    return result


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: variants of a few originals, exact copies, short, empty and very long ones."""
    rng = random.Random(3)
    rows: list[str | None] = [None, "", "  ", "one", "one", "one two three", "ONE two three"]
    for _ in range(6):
        original = [rng.choice(WORDS) for _ in range(rng.choice((12, 60, 300)))]
        for changes in (0, 0, 1, 2, 4, 8, 20):
            changed = list(original)
            for _ in range(changes):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            rows.append(" ".join(changed))
    long = " ".join(rng.choice(WORDS) for _ in range(60_000))
    return dict(enumerate([*rows, long, long + " end"]))


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = {i: {j for j in sets if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, node int, same int")
    found = {r.doc_id: (r.n_links, r.class_id) for r in near_duplicates(docs).collect()}
    assert found == expected_classes(linked)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in found.values()}


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "other"), (3, "words"), (None, "x y"), (None, "x y"), (4, None), (4, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({r for r in rows if r[0] != 2}, key=str)


def test_blocks_of_a_large_group_find_all_links(spark, monkeypatch):
    """The same group gives the same links when it is cut into many blocks."""
    monkeypatch.setattr("dropzone.llm.near_duplicates.BLOCK_SETS", 7)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[:i] + ["x"] + base[i + 1 :])) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.class_id) for r in found} == {(39, 0)}


def test_links_within_one_of_two_blocks_count_once(spark, monkeypatch):
    """Of groups of two that are cut into two blocks, many lie in one block as a whole."""
    monkeypatch.setattr("dropzone.llm.near_duplicates.BLOCK_SETS", 1)
    rows = [(2 * g + k, " ".join(f"w{g}x{i}" for i in range(100 + k))) for g in range(20) for k in range(2)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_links, r.class_id) for r in found} == {(i, 1, i - i % 2) for i in range(40)}


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 24))
    vectors = [(c + rng.normal(scale=s, size=24)).tolist() for c in centres for s in (0, 0, 0.1, 0.3, 0.5, 0.6)]
    vectors += [[2 * x for x in vectors[0]], None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.0]]
    usable = {i: np.array(v) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}

    def close(a, b):
        return len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.9

    linked = {i: {j for j in usable if i in usable and i != j and close(usable[i], usable[j])} for i in range(len(vectors))}
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()} == expected_classes(linked)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}
