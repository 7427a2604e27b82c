"""Raking against plain iterative proportional fitting, and the sample against its targets."""

import itertools
import random

import numpy as np
import pytest

from qalake.llm import mixture
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose


def test_weights_equal_plain_fitting(spark):
    rng = np.random.default_rng(3)
    tokens = rng.integers(10, 500, (4, 3, 2))
    goals = [np.array(g) for g in ([0.4, 0.3, 0.2, 0.1], [0.5, 0.3, 0.2], [0.6, 0.4])]
    want = tokens.astype(float)
    for _ in range(200):
        for axis, goal in enumerate(goals):
            others = tuple(a for a in range(3) if a != axis)
            shape = [-1 if a == axis else 1 for a in range(3)]
            want *= (goal * tokens.sum() / want.sum(others)).reshape(shape)
    rows = [(*map(str, at), int(tokens[at])) for at in itertools.product(*map(range, tokens.shape))]
    cells = spark.createDataFrame(rows, "source string, language string, topic string, tokens bigint")
    targets = {c: spark.createDataFrame([(str(i), float(g)) for i, g in enumerate(goal)],
                                        f"{c} string, target double")
               for c, goal in zip(mixture.CELL, goals, strict=True)}
    got = mixture.rake(cells, targets, tolerance=1e-6).collect()
    for r in got:
        at = int(r.source), int(r.language), int(r.topic)
        assert r.weight * r.tokens == pytest.approx(want[at], rel=1e-3)


def test_sample_meets_budget_and_targets(spark):
    rng = random.Random(1)
    rows = [(i, prose(i, rng.randrange(20, 60)), "big" if i % 4 else "small", "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    even = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, target double")
    mixed = mixture.mix_documents(docs, share=0.3, targets={"source": even}).select("source", "mix.*")
    total = mixed.agg({"tokens": "sum"}).first()[0]
    kept = dict(mixed.selectExpr("source", "tokens * draws t").groupBy("source").sum("t").collect())
    assert sum(kept.values()) / total == pytest.approx(0.3, abs=0.03)
    assert kept["small"] / sum(kept.values()) == pytest.approx(0.5, abs=0.05)


def test_scarce_documents_meet_their_target(spark):
    rows = [(i, prose(i, 30), "big" if i % 20 else "small", "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    goal = spark.createDataFrame([("big", 0.7), ("small", 0.3)], "source string, target double")
    kept = mixture.sample_mixture(docs, share=0.5, targets={"source": goal})
    words = dict(kept.select("source", mixture.token_weight(kept.text).alias("n"))
                 .groupBy("source").sum("n").collect())
    total = docs.select(mixture.token_weight(docs.text).alias("n")).agg({"n": "sum"}).first()[0]
    assert sum(words.values()) / total == pytest.approx(0.5, abs=0.03)
    assert words["small"] / sum(words.values()) == pytest.approx(0.3, abs=0.02)


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "if(doc_id % 2 = 0, null, 's') source",
                                                  "cast(null as string) lang")
    mixed = mixture.mix_documents(docs).collect()
    assert len(mixed) == len(ODD_TEXTS) + 1 and all(r.mix.draws is not None for r in mixed)
    kept = mixture.sample_mixture(docs, share=1.0, exponent=1.0)
    assert kept.columns == docs.columns and kept.count() == len(mixed)
    none = no_documents(spark).selectExpr("*", "'' source", "'' lang")
    assert mixture.mix_documents(none).count() == 0


def test_texts_without_words_only(spark):
    docs = documents(spark, ["", None, " ", "\n"]).selectExpr("*", "'s' source", "'en' lang")
    mixed = mixture.mix_documents(docs).collect()
    assert len(mixed) == docs.count() and all(r.mix.draws == 0 for r in mixed)
    assert mixture.sample_mixture(docs).count() == 0


def test_topics(spark):
    texts = ["the license and the court", "password, data and price", "", None, "river"]
    docs = documents(spark, texts)
    rows = docs.select("doc_id", mixture.topic_of(docs.text).alias("t")).distinct().collect()
    assert dict(map(tuple, rows)) == {0: "law", 1: "technology", 2: "general", 3: "general",
                                      4: "general"}
