"""Token alignment against a plain walk over both token sequences."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from qalake.llm import alignment
from qalake.llm.jobs import token_alignment
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose

A_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SPACED = [" ", "  ", " a", "a ", "a  b", "a\n b", "a \nb", "é  b", "x\r\n\r\n  y", "a▁b",
          "a\x00b", "<s> </s> <unk> <0x41>", "!\x1c !", "tab\t tab", "trailing line\n", "ﬁ ² 　 x"]


def plain_tokens(text):
    """Token ids with the bytes of each, encoded from the whole text."""
    a = Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=B_FILE)
    byte = alignment.byte_of_symbol()
    left = [(i, bytes(byte[c] for c in a.id_to_token(i)))
            for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, alignment.piece_bytes(b.id_to_piece(i))) for i in b.encode(text)]
    same = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (left, right))
    return (left, right) if text and same else ([], [])


def plain_alignment(text):
    """Groups and links by walking over every byte."""
    sides = plain_tokens(text or "")
    owner = [[k for k, (_, raw) in enumerate(side) for _ in raw] for side in sides]
    links = sorted(set(zip(*owner, strict=True)))
    ends = [set(np.cumsum([len(raw) for _, raw in side]).tolist()) for side in sides]
    groups, start = [], 0
    for stop in sorted(ends[0] & ends[1]):
        groups.append("|".join(",".join(str(sides[s][k][0]) for k in sorted(set(
            owner[s][start:stop]))) for s in (0, 1)))
        start = stop
    return sides, [(sides[0][i][0], sides[1][j][0]) for i, j in links], groups


def test_equals_a_plain_walk(spark, sf001, monkeypatch):
    real = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(40).collect()]
    texts = [*ODD_TEXTS, *SPACED, *real, *(prose(i, 60) for i in range(5))]
    plain = [plain_alignment(t) for t in texts]
    got = alignment.align_tokens(documents(spark, texts), A_FILE, B_FILE).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        (a, b), links, groups = plain[row.doc_id]
        found = row.alignment
        assert (found.n_a, found.n_b, found.n_groups, found.n_links) == (
            len(a), len(b), len(groups), len(links)), texts[row.doc_id]
        assert found.groups == ";".join(groups)
        assert Counter(dict(zip(zip(found.link_a, found.link_b, strict=True), found.link_n,
                                strict=True))) == Counter(links)
    assert alignment.align_tokens(no_documents(spark), A_FILE, B_FILE).count() == 0


def test_pieces_of_any_size_give_the_same_overlaps():
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 60):
        stop = 3 * n
        a, b = (np.append(np.flatnonzero(rng.random(stop) < p), stop) for p in (0.4, 0.6))
        want = {(int(np.searchsorted(a, c)), int(np.searchsorted(b, c))) for c in np.union1d(a, b)}
        for size in (2, 3, 16, 1000):
            i, j, a_shared, b_shared = alignment.overlaps(a, b, size)
            assert len(i) == len(want) and set(zip(i.tolist(), j.tolist(), strict=True)) == want
            assert a[a_shared].tolist() == b[b_shared].tolist() == np.intersect1d(a, b).tolist()


def test_link_counts(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", "a  b", *(prose(rng.randrange(9), 30) for _ in range(20))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    total, links = Counter(), [plain_alignment(t)[1] for t in texts]
    for i in [*range(len(texts)), 0]:
        total.update(links[i])
    highest = Counter()
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)
    # Few enough frequent links that most are joined.
    for most in (10, 500_000):
        monkeypatch.setattr(alignment, "FREQUENT_LINKS", most)
        rows = token_alignment(spark, str(tmp_path)).collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            assert r.count_sum == sum(total[x] for x in links[r.doc_id])
            assert r.n_best == sum(total[x] == highest[x[1]] for x in links[r.doc_id])
            assert (r.groups_sha256 == "") == (r.n_a == 0)


def test_few_links_count_as_frequent(spark):
    counts = spark.createDataFrame([(n,) for n in [1] * 50 + [2] * 20 + [30, 40, 500]], "count bigint")
    for most in (0, 2, 10, 30, 100):
        least = alignment.frequent_from(counts, most)
        assert counts.filter(F.col("count") >= least).count() <= most
