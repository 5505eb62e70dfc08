"""Packing, token totals and licences."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from dropzone.llm.licences import licences
from dropzone.llm.packing import CAPACITY, packed_pieces
from dropzone.llm.token_counts import commit_batch, token_totals

ODD_TEXTS = [None, "", "a", "It's  12,5 %\n\n\tdone !", "é\U0001f600 ñandú 中文 ½²", "word " * 9000, " " * 3000, "x" * 5000, "<|endoftext|>", "one  <|endoftext|>  two<|endoftext|>", "it'll we've I'm", " " * 1_100_000 + "x", "a" + "\t" * 20_000 + "\x1c" + "\n" * 20_000 + " é"]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = dict(enumerate(ODD_TEXTS * 2))
    rows = packed_pieces(spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, length int")).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0
        by_doc.setdefault(r.doc_id, []).append((r.start, ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in docs.items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[i], key=lambda p: p[0])
        assert [s for s, _ in pieces] == np.cumsum([0, *(len(p) for _, p in pieces)])[:-1].tolist()
        assert np.concatenate([p for _, p in pieces]).tolist() == expected
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == CAPACITY or end & (end - 1) == 0


def test_packing_an_empty_table(spark):
    assert packed_pieces(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def changes(spark, rows):
    state = "struct<source:string,lang:string,text:string>"
    return spark.createDataFrame(rows, f"before {state}, after {state}")


def totals(spark, table):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals(spark, table).collect()}


def test_token_totals_follow_changes_once(spark, scratch_dir, monkeypatch):
    assert totals(spark, scratch_dir) == {}
    first = changes(spark, [(None, ("s", "en", "a b")), (None, ("s", "en", "a")), (None, ("t", None, "a")), (None, ("t", "de", None))])
    assert commit_batch(first, scratch_dir, "1")
    assert not commit_batch(first, scratch_dir, "1")
    expected = {("s", "en"): (2, 3), ("t", None): (1, 1), ("t", "de"): (1, 0)}
    assert totals(spark, scratch_dir) == expected
    second = changes(spark, [(("s", "en", "a b"), ("s", "en", "a b c")), (("t", None, "a"), None), (None, None)])
    with monkeypatch.context() as broken:  # fails between the differences and the commit record
        broken.setattr(type(spark), "createDataFrame", None)
        try:
            commit_batch(second, scratch_dir, "2")
        except TypeError:
            pass
    assert totals(spark, scratch_dir) == expected
    assert commit_batch(second, scratch_dir, "2")
    assert totals(spark, scratch_dir) == {("s", "en"): (2, 4), ("t", "de"): (1, 0)}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit = "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    files = [
        ("a/LICENSE", mit), ("a/b/c.py", "x = 1"), ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/d/e.py", ""), ("a/b/d/f.py", "# Licensed under the Apache License, Version 2.0.\nimport x"), ("r.txt", None), (None, "t"), ("a/b/c.py", "x = 1"),
        ("b/LICENSE", "All about a licence to fish."), ("b/x", "y"),
    ]
    table = spark.createDataFrame([(p, t, 1, 2) for p, t in files], "path string, text string, similarity int, above int")
    found = [(r.path, r.licence, r.licence_from) for r in licences(table).collect()]
    expected = [
        ("a/LICENSE", "MIT", "file"), ("a/b/c.py", "MIT", "a"), ("a/b/d/COPYING", "GPL-3.0", "file"), ("a/b/d/e.py", "GPL-3.0", "a/b/d"),
        ("a/b/d/f.py", "Apache-2.0", "file"), ("r.txt", None, None), (None, None, None), ("a/b/c.py", "MIT", "a"), ("b/LICENSE", None, None), ("b/x", None, None),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert licences(table.limit(0)).where(F.col("path") == "x").collect() == []
