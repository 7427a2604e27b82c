"""Spelling variants against a comparison of all pairs of words.  All words are made up."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from qalake.llm import spelling
from tests.llm.rows import ODD_TEXTS, documents


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1


def plain_groups(counts, factor):
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= factor * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def changed(rng, word, letters):
    i, c = rng.randrange(len(word) + 1), rng.choice(letters)
    return rng.choice([word[:i] + c + word[i:], word[:i] + word[i + 1:], word[:i] + c + word[i + 1:]])


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefghijklmnoprstuvö"])
def test_equals_comparing_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    counts = {}
    for _ in range(40):
        word, n = "".join(rng.choice(letters) for _ in range(rng.randrange(7, 13))), 5000
        for _ in range(6):
            counts.setdefault(word, n)
            word, n = changed(rng, word, letters), max(1, n // rng.choice([1, 3, 10, 11]))
    rows = [(w, n) for w, n in counts.items()] + [(None, 3), ("", 3), ("short", 100)]
    words = (spark.createDataFrame(rows, "word string, n int")
             .select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"), F.lit(1).alias("n")))
    want = plain_groups({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}, 10)
    got = spelling.group_spellings(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert spelling.group_spellings(words.filter("word = 'none'")).count() == 0


def test_pivots_are_the_cheapest_two_apart():
    rng = random.Random(1)
    for _ in range(500):
        places = sorted(rng.sample(range(9), rng.randrange(3, 8)))
        costs = [rng.randrange(6) for _ in places]
        cost = dict(zip(places, costs, strict=True))
        a, b = spelling.pivots(places, costs)
        assert b - a >= 2 and cost[a] + cost[b] == min(
            cost[x] + cost[y] for x, y in product(places, places) if y - x >= 2)


def test_letter_runs(spark):
    texts = [*ODD_TEXTS, "Straße ÀB-cd×÷ Zz9x"]
    rows = documents(spark, texts).select("doc_id", F.transform(
        spelling.letter_runs(F.col("text")), spelling.lower_a_to_z).alias("w"))
    found = {r.doc_id: r.w for r in rows.collect()}
    assert found[0] is None and found[1] == [] and found[len(texts) - 1] == [
        "straße", "Àb", "cd×÷", "zz", "x"]
