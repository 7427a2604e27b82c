"""Finds licence texts and notices in documents.

Passages are reduced to their lower-case words and compared with licence templates by the
Dice coefficient of their different word pairs.  Passages are lines, paragraphs of several
lines (also in source comments, whose marks don't count), licences named within a sentence,
and SPDX identifiers.  A passage that is much shorter or longer than a template cannot reach
the threshold, so it is not compared with it.  All work is done by DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.llm.texts import column

SIMILARITY = 0.8

# Whole licences by paragraph.
MIT = ["""Permission is hereby granted, free of charge, to any person obtaining a copy of
    this software and associated documentation files (the "Software"), to deal in the
    Software without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following
    conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies
    or substantial portions of the Software.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
    PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
    FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE."""]
ISC = ["""Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.""",
    """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
    THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
    SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
    ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
    OR PERFORMANCE OF THIS SOFTWARE."""]
BSD = ["""Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:""",
    """1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
    EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
    AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
    OF THE POSSIBILITY OF SUCH DAMAGE."""]
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission."""
WHOLE = {"MIT": MIT, "ISC": ISC, "BSD-2-Clause": BSD,
         "BSD-3-Clause": [*BSD[:3], BSD_NAMES, BSD[3]]}

# Identifier, name as used in sentences.
NAMES = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("GPL", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
]

# Licence, notice that refers to it.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation;
        either version 2 of the License, or (at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", """This work is licensed under a Creative Commons Attribution 4.0 International
        License."""),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0
        International License."""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
TEMPLATES = [
    *NOTICES, *NAMES,
    *((name, text.lower().replace("version ", short)) for name, text in NAMES
      for short in ("v", "v. ") if "ersion " in text),
    *((name, "SPDX-License-Identifier: " + name) for name in sorted({n for n, _ in NOTICES + NAMES})),
    *((name, " ".join(paragraphs)) for name, paragraphs in WHOLE.items()),
    *(("MIT", p) for p in MIT), *(("ISC", p) for p in ISC), *(("BSD", p) for p in BSD),
    ("BSD-3-Clause", BSD_NAMES),
]
NAMED = (r"(?i)\bunder (?:the )?(?:terms of (?:the )?)?([a-z0-9][a-z0-9 ,.-]{0,60}?\blicen[sc]e\b"
         r"(?:,? v(?:ersion|\.)? ?[0-9][0-9.]*)?)")
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*[A-Za-z0-9.+-]+"


def word_pairs(text: str) -> list[str]:
    """The different pairs of neighbouring words of a template."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:], strict=False))))


def passages(text: Column) -> Column:
    """The lines of a text, then its paragraphs of more than one line.

    Lines without ASCII letters or digits, such as empty lines of a comment, part paragraphs.
    """
    framed = F.concat(F.lit("\n"), text, F.lit("\n"))
    parts = F.transform(F.split(framed, r"\n[^A-Za-z0-9\n]*(?=\n)"), lambda p: F.btrim(p, F.lit("\n")))
    return F.concat(F.split(text, "\n"), F.filter(parts, lambda p: F.contains(p, F.lit("\n"))))


def mentions(text: Column) -> Column:
    """Licences named after "under" within sentences, and SPDX identifiers."""
    found = F.concat(F.regexp_extract_all(text, F.lit(NAMED), F.lit(1)),
                     F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)))
    return F.when(F.contains(F.lower(text), F.lit("licen")), found).otherwise(
        F.array().cast("array<string>"))


def best_match(passage: Column, templates: list[tuple[str, str]], similarity: float) -> Column:
    """The most similar template of a passage as (dice, license); NULL if none is near enough."""
    known = [(name, word_pairs(t)) for name, t in templates]
    sizes = [len(p) for _, p in known]
    # 2 * common / (a + b) >= t with common <= min(a, b) bounds the sizes' ratio.
    ratio = similarity / (2 - similarity)
    low, high = min(sizes) * ratio, max(sizes) / ratio
    words = F.split(F.trim(F.regexp_replace(F.lower(passage), "[^a-z0-9]+", " ")), " ")

    def compare(w: Column) -> Column:
        pairs = F.array_distinct(F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1),
                                            F.slice(w, F.lit(2), F.size(w) - 1),
                                            lambda a, b: F.concat_ws(" ", a, b)))
        return F.when(F.size(w) > low, F.element_at(F.transform(F.array(pairs), score), 1))

    def score(pairs: Column) -> Column:
        n = F.size(pairs)
        scores = [F.when(n.between(len(p) * ratio - 1e-9, len(p) / ratio + 1e-9), F.struct(
            (2 * F.size(F.array_intersect(pairs, F.array(*map(F.lit, p)))) / (n + len(p)))
            .alias("dice"), F.lit(name).alias("license"))) for name, p in known]
        best = F.array_max(F.array(*scores))
        return F.when((n <= high) & (best.dice >= similarity - 1e-9), best)

    return F.element_at(F.transform(F.array(words), compare), 1)


def find_licenses(docs: DataFrame, text: str = "text", into: str = "licenses",
                  templates: list[tuple[str, str]] = TEMPLATES,
                  similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with an array column ``into`` of (license, dice, passage).

    Lines come first, then paragraphs, then licences only mentioned in a passage that is like
    no template; each in text order.  Of templates that are equally similar, the last by name
    counts.  NULL and empty texts have none.  Texts of any length are searched whole, and each
    row for itself, so repeated rows get the same result.
    """
    body = F.coalesce(column(docs, text), F.lit(""))

    def matches(parts: Column) -> Column:
        found = F.transform(parts, lambda p: F.struct(
            best_match(p, templates, similarity).alias("best"), p.alias("passage")))
        return F.transform(F.filter(found, lambda f: f.best.isNotNull()), lambda f: F.struct(
            f.best.license.alias("license"), f.best.dice.alias("dice"), f.passage.alias("passage")))

    def with_mentions(found: Column) -> Column:
        new = F.filter(mentions(body), lambda m: ~F.exists(
            found, lambda f: F.contains(f.passage, m)))
        return F.concat(found, matches(new))

    return docs.withColumn(into, F.element_at(F.transform(
        F.array(matches(passages(body))), with_mentions), 1))
