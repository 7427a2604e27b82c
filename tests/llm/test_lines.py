"""Line deduplication against comparing every line with all earlier ones."""

import random

import pytest

from qalake.llm import lines
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose


def plain(texts, similarity=0.8):
    earlier, out = [], []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        kept = []
        for line in text.split("\n"):
            words = set(line.lower().split())
            if words:
                repeated = any(len(words & e) >= similarity * len(words | e) for e in earlier)
                earlier.append(words)
                if repeated:
                    continue
            kept.append(line)
        out.append("\n".join(kept))
    return out


@pytest.mark.parametrize("at_a_time", [2000, 2_000_000])
def test_equals_comparing_all_lines(spark, monkeypatch, at_a_time):
    monkeypatch.setattr(lines, "PAIRS_AT_A_TIME", at_a_time)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randrange(3, 40))] for _ in range(60)]

    def changed(words):
        words = list(words)
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    texts = [t for t in ODD_TEXTS if t is None or t.isascii()]
    texts += ["\n".join(changed(rng.choice(base)) for _ in range(rng.randrange(1, 90)))
              for _ in range(40)]
    texts += [prose(3, 40), prose(3, 40)]
    docs = documents(spark, texts)
    got = lines.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    want = plain(texts)
    assert len(rows) == len(texts) + 1
    assert all(r.text == want[r.doc_id] for r in rows)
    counted = {r.doc_id: r for r in lines.count_repeated_lines(docs).collect()}
    for i, text in enumerate(texts):
        before, after = (text or "").count("\n"), (want[i] or "").count("\n")
        if want[i]:
            assert len(counted[i].repeated) == before - after


def test_no_documents_and_no_keys(spark):
    assert lines.drop_repeated_lines(no_documents(spark)).count() == 0
    line = "one two three four five six"
    docs = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line)],
                                 "doc_id bigint, text string")
    got = sorted(map(tuple, lines.drop_repeated_lines(docs).collect()), key=str)
    assert got == [(1, line), (2, ""), (None, line), (None, line)]


def test_copies_with_short_lines_leave_no_shred(spark):
    text = "Bread\n\nflour and water\nknead it well and let it rest for an hour\nbake"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "bake\na cake")],
                                 "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got[1] == text and not got[2].strip() and got[3] == "a cake"


def test_many_different_short_lines_all_stay(spark):
    text = "\n".join(f"w{i}" for i in range(300_000))
    docs = spark.createDataFrame([(1, text), (2, "w7\nw300000")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: text, 2: "w300000"}


def test_texts_left_too_short_go(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    own = " ".join(f"o{i}" for i in range(50))
    texts = [shared, f"{shared}\nonly a few words", f"{shared}\n{own}", "short from the start", None, ""]
    docs = documents(spark, texts)
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, least_words=50).collect()}
    assert got == {0: shared, 2: own, 3: texts[3], 4: None, 5: ""}


def test_versions_of_all_sizes_are_found(spark):
    rng = random.Random(8)
    texts = []
    for n in range(4, 120):
        words = [f"n{n}w{i}" for i in range(n)]
        changed = n // 9  # so many replaced words leave a similarity of 0.8 at least
        texts += [" ".join(words), " ".join([f"x{n}y{i}" for i in range(changed)] + words[changed:]),
                  " ".join(rng.sample(words, n - n // 5))]
    docs = spark.createDataFrame([(1, "\n".join(texts))], "doc_id bigint, text string")
    assert lines.drop_repeated_lines(docs).first().text == plain(["\n".join(texts)])[0]


def test_unrelated_lines_that_share_words_are_not_compared(spark, monkeypatch):
    rng = random.Random(9)
    text = "\n".join(" ".join(f"w{i}" for i in rng.sample(range(20_000), 200)) for _ in range(300))
    compared, similar = [], lines.similar

    def counting(pairs, *others):
        compared.append(pairs.distinct().count())
        return similar(pairs, *others)

    monkeypatch.setattr(lines, "similar", counting)
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert lines.drop_repeated_lines(docs).first().text == text
    assert sum(compared) < 5 * 300


def test_long_lines_of_common_words_go_by_their_sketches(spark, monkeypatch):
    rng = random.Random(10)
    text = "\n".join(" ".join(f"w{i}" for i in rng.sample(range(600), 200)) for _ in range(300))
    compared, similar_slice = [], lines.similar_slice

    def counting(pairs, *others):
        compared.append(pairs.count())
        return similar_slice(pairs, *others)

    monkeypatch.setattr(lines, "similar_slice", counting)
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert lines.drop_repeated_lines(docs).first().text == text
    assert sum(compared) < 300
