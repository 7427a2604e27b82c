"""Quality measures against plain counts, and the kept documents against held-out labels."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from qalake.llm import quality
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    grams = Counter(zip(words, words[1:], words[2:], strict=False))
    twice = {i + k for i, g in enumerate(zip(words, words[1:], words[2:], strict=False))
             if grams[g] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(twice))


def test_measures_equal_plain_counts(spark):
    texts = [*ODD_TEXTS, *(prose(i, 5 + 9 * i) for i in range(30)), "x # | <b>\nx # | <b>\n\n"]
    docs = documents(spark, texts)
    for row in quality.score_quality(docs, into="q").collect():
        assert tuple(row.q)[:5] == plain_measures(row.text)
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert quality.score_quality(no_documents(spark), into="q").count() == 0


def test_verdicts_agree_with_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.score_quality(docs, into="q").select("doc_id", quality.keeps(F.col("q"))
                                                          .alias("kept"), "q.base_failed")
    rows = scored.filter("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.1


def test_weights_recover_known_accuracies():
    rng = np.random.default_rng(5)
    truth = rng.random(50_000) < 0.7
    accuracy = np.array([0.95, 0.8, 0.7, 0.9])
    right = rng.random((50_000, 4)) < accuracy
    vote = np.where(right == truth[:, None], 1, -1)
    vote[rng.random((50_000, 4)) < 0.3] = 0
    patterns, counts = np.unique(vote, axis=0, return_counts=True)
    prior, weights = quality.fit_votes(patterns, counts.astype(float))
    assert abs(1 / (1 + np.exp(-prior)) - 0.7) < 0.03
    assert np.allclose(weights[:, 2], np.log(accuracy / (1 - accuracy)), atol=0.25)
