"""Licence notices against comparing every passage with every template."""

import re
import textwrap

from qalake.llm import licenses
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose


def plain(text):
    lines = (text or "").split("\n")
    blocks = [[]]
    for line in lines:
        if re.search("[A-Za-z0-9]", line):
            blocks[-1].append(line)
        else:
            blocks.append([])
    mentioned = re.findall(licenses.NAMED, text or "") + re.findall(licenses.IDENTIFIER, text or "")
    found = []
    for passage in [*lines, *("\n".join(b) for b in blocks if len(b) > 1)]:
        found += match(passage)
    known = [p for _, _, p in found]
    for passage in mentioned:
        if not any(passage in k for k in known):
            found += match(passage)
    return [f[:2] for f in found]


def match(passage):
    pairs = set(licenses.word_pairs(passage))
    scores = [(2 * len(pairs & t) / (len(pairs) + len(t)), name) for name, t in PAIRS]
    return [(max(scores)[1], round(max(scores)[0], 9), passage)] if max(scores)[0] >= 0.8 else []


PAIRS = [(n, set(licenses.word_pairs(t))) for n, t in licenses.TEMPLATES]


def test_equals_comparing_all(spark):
    mit = re.sub(r"\s+", " ", licenses.MIT[0])
    texts = [*ODD_TEXTS, *(f"{prose(i, 9)}\n{t}\nend" for i, (_, t) in enumerate(licenses.TEMPLATES)),
             f"Copyright\n\n{mit[:150]}\n{mit[150:]}\n\nend", mit.replace("Software", "Program"),
             "LICENSED UNDER the Apache-License, version 2.0!", "licensed under the stars"]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert [(f.license, round(f.dice, 9)) for f in row.licenses] == plain(row.text)
    assert sum(bool(r.licenses) for r in rows) >= len(licenses.TEMPLATES)
    assert licenses.find_licenses(no_documents(spark)).count() == 0


def test_comments_sentences_and_identifiers(spark):
    whole = "\n\n".join(re.sub(r"\s+", " ", p) for p in licenses.MIT)
    wrapped = "\n".join(textwrap.fill(p, 70) for p in whole.split("\n\n"))
    comment = "/*\n" + re.sub("(?m)^", " * ", "Copyright (c) 2020 A. Author\n\n" + whole) + "\n */\nint x;"
    texts = {comment: "MIT", "# " + wrapped.replace("\n", "\n# "): "MIT",
             "The tool is free, released under the MIT License, and small.": "MIT",
             "You may copy it under the terms of the GNU General Public License v. 2 only.": "GPL-2.0",
             "x = 1  # SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
             "It is sold under a driving licence.": None, "under " * 5000 + "licence": None}
    rows = {r.text: {f.license for f in r.licenses}
            for r in licenses.find_licenses(documents(spark, list(texts))).collect()}
    for text, name in texts.items():
        assert rows[text] == ({name} if name else set()), text[:80]
