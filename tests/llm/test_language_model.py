"""Language models: losses equal plain counting, and scores tell domains apart on held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from qalake.llm import language_model as lm
from tests.llm.rows import ODD_TEXTS, documents, no_documents


def test_losses_equal_plain_counting(spark, monkeypatch):
    """Rare words and pairs count too; each text is scored by models without its own words."""
    monkeypatch.setattr(lm, "WORDS_AT_A_TIME", 300)  # totals come from about ten ranges
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(60)) for _ in range(50)]
    rows = [(t, i % 3 == 0) for i, t in enumerate(texts)]
    held = Counter(w for t in texts for w in {*t.split(), None})
    vocabulary = [w for w, n in held.items() if n > 1] + ["of one text only"]

    def pairs_of(text):
        return list(zip([None, *text.split()], [*text.split(), None], strict=True))

    size = [sum(len(pairs_of(t)) for t, in_target in rows if in_target or m == 0) for m in (0, 1)]

    def chance_without(left_out, m):
        """The chance of a word after another under model ``m``: 0 background, 1 target."""
        scale = 1 if m else size[1] / size[0]
        pairs = Counter(p for i, (t, in_target) in enumerate(rows)
                        if i != left_out and (in_target or m == 0) for p in pairs_of(t))
        single, before = Counter(), Counter()
        for (b, w), n in pairs.items():
            single[w] += n * scale
            before[b] += n * scale
        mass = sum(single.values()) + len(vocabulary)
        return lambda b, w: (pairs[b, w] * scale + 10 * (single[w] + 1) / mass) / (before[b] + 10)

    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "doc_id int, text string, target boolean").repartition(7)
    scored = lm.score_likeness(docs, docs.filter("target").select("doc_id")).collect()
    assert len(scored) == len(texts)
    for r in scored:
        background, target = (-np.mean([np.log(chance(b, w)) for b, w in pairs_of(r.text)])
                              for chance in (chance_without(r.doc_id, m) for m in (0, 1)))
        assert np.allclose([r.loss.background_loss, r.loss.target_loss], [background, target])


def test_counts_do_not_grow_with_the_documents_that_share_them():
    words = pa.array([[5, 8, 5, 8, lm.EDGE]] * 1000, pa.list_(pa.int64()))
    documents = pa.RecordBatch.from_pydict({
        "row": pa.array(range(1000)), "target": pa.array([True, False] * 500), "words": words})
    groups = lm.pack_documents([documents])
    counts = pa.Table.from_batches(lm.count_groups(groups_with_ids(groups), 4, 0, 1))
    # Three words with the edge, and the pairs edge 5, 5 8, 8 5 and 8 edge.
    assert sum(map(len, counts["codes"])) == 7
    assert sorted(n for row in counts["n"].to_pylist() for n in row) == [
        1000, 1000, 1000, 1000, 2000, 2000, 2000]


def groups_with_ids(groups):
    for i, group in enumerate(groups):
        yield group.append_column("group", pa.array([i]))


def test_texts_stay_in_place_when_the_target_is_looked_up(spark, monkeypatch, capsys):
    plans, stored = [], lm.stored

    def noting(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return stored(df)

    monkeypatch.setattr(lm, "stored", noting)
    docs = documents(spark, ["a b c d", "a b d c", "c d a b"])
    target = docs.filter("doc_id = 1").select("doc_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large target
    try:
        assert lm.score_likeness(docs, target).count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    packing = [p for p in plans if "pack_documents" in p]
    assert packing and not any("Join" in p for p in packing)


def test_random_target_gives_no_preference(spark):
    """Documents are not taken for good because they were counted as good."""
    rng = random.Random(4)
    docs = documents(spark, [" ".join(f"w{int(rng.paretovariate(0.3))}" for _ in range(100))
                             for _ in range(600)])
    chosen = set(rng.sample(range(1, 600), 200))
    target = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
    rows = lm.score_likeness(docs, target).collect()
    score = {r.doc_id: r.loss.target_loss - r.loss.background_loss for r in rows}
    inside = [s for i, s in score.items() if i in chosen]
    outside = [s for i, s in score.items() if i and i not in chosen]
    error = np.sqrt(np.var(inside) / len(inside) + np.var(outside) / len(outside))
    assert abs(np.mean(inside) - np.mean(outside)) < 4 * error


def test_scores_tell_domains_apart(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(200)]

    def text(step):
        at, out = rng.randrange(200), []
        for _ in range(80):
            at = (at + step * rng.randrange(1, 4)) % 200
            out.append(words[at])
        return " ".join(out)

    # Both domains use the same words, in different order.
    docs = documents(spark, [text(1 if i % 2 else 7) for i in range(600)] + ODD_TEXTS)
    target = docs.filter("doc_id < 300 and doc_id % 2 = 1").select("doc_id")
    rows = lm.score_likeness(docs, target, into="l").collect()
    assert len(rows) == 601 + len(ODD_TEXTS)
    score = {r.doc_id: r.l.target_loss - r.l.background_loss for r in rows if r.l.n_words}
    held_out = [(score[i], i % 2) for i in range(300, 600)]
    near = np.mean([s for s, d in held_out if d])
    far = np.mean([s for s, d in held_out if not d])
    right = np.mean([(s < (near + far) / 2) == bool(d) for s, d in held_out])
    assert right > 0.95
    assert all(r.l.target_loss is None for r in rows if not r.l.n_words)


def test_no_documents(spark):
    none = no_documents(spark)
    assert lm.score_likeness(none, none.select("doc_id")).count() == 0
