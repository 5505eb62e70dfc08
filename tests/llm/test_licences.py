"""Licences of a small made-up source tree."""

from __future__ import annotations

import pytest

from dropzone.llm.licence_texts import GNU, GNU_STATEMENTS, TEXTS
from dropzone.llm.licences import licences

TEXT = dict(reversed(TEXTS))  # the first text of each licence


def gnu_header(licence: str) -> str:
    """The header as programs have it, broken into comment lines."""
    name, version, date = next(row[1:] for row in GNU if row[0] == licence)
    words = GNU_STATEMENTS[0].format(name=name, version=version, date=date).split()
    lines = [" ".join(words[k : k + 11]) for k in range(0, len(words), 11)]
    return "/* tool.c\n * Copyright (C) 1999 Ann Example\n *\n" + "".join(f" * {line}\n" for line in lines) + " */\nint main() {}\n"


FILES = {
    **{f"gnu/{licence}.c": (gnu_header(licence), licence, "file") for licence, *_ in GNU},
    "a/sa.md": ("Some words about the work.\nLicensed under CC BY-SA 4.0\nMore of them.", "CC-BY-SA-4.0", "file"),
    "a/spdx.py": ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport os\n", "GPL-2.0", "file"),
    "a/said.py": ("# This file is licensed under the MIT License.\nimport os\n", "MIT", "file"),
    "a/isc.js": ("// " + TEXT["ISC"].replace(". ", ".\n// ") + "\nlet x", "ISC", "file"),
    "mit/LICENSE-MIT": ("MIT License\n\nCopyright (c) 2020 Ann Example\n\n" + TEXT["MIT"], "MIT", "file"),
    "mit/src/deep/x.py": ("import os", "MIT", "mit"),
    "bsd/two/LICENSE": ("Copyright 2020 Ann Example\n" + TEXT["BSD-2-Clause"], "BSD-2-Clause", "file"),
    "bsd/three/COPYING": ("Copyright 2020 Ann Example\n" + TEXT["BSD-3-Clause"], "BSD-3-Clause", "file"),
    "bsd/three/x.c": (None, "BSD-3-Clause", "bsd/three"),
    "bsd/x.c": ("", None, None),
    "b/driver.txt": ("She renewed her driving licence and left. " * 2000, None, None),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(path, text, "x") for path, (text, *_) in FILES.items()] + [(None, "no path", "x"), ("a/said.py", FILES["a/said.py"][0], "x")]
    table = licences(spark.createDataFrame(rows, "path string, text string, licence string"))
    assert table.columns == ["path", "licence", "similarity", "licence_from"]
    return table.collect()


def test_every_file_has_its_licence(found):
    assert {r.path: (r.licence, r.licence_from) for r in found} == {path: tuple(expected) for path, (_, *expected) in FILES.items()} | {None: (None, None)}
    assert len(found) == len(FILES) + 2


def test_an_empty_tree(spark):
    assert licences(spark.createDataFrame([], "path string, text string")).collect() == []
