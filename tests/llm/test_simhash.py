"""Fingerprints and near-duplicate groups against comparing all pairs."""

import random
import re

import numpy as np
import xxhash

from qalake.llm import simhash
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(grams))


def components(prints, distance=3):
    names = dict(enumerate(prints))
    lead = {i: i for i in names}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for i in names:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((top(i), top(j)))
                lead[b] = a
    return [top(i) for i in names]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    base = [prose(i, 300).split() for i in range(6)]
    near = []
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(300)] = "changed"
            near.append(" ".join(copy))
    texts = [*ODD_TEXTS, *near, *near[:5]]
    docs = documents(spark, texts)
    want = [plain_fingerprint(t) for t in texts]
    groups = simhash.group_near_duplicates(docs).distinct().collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in groups} == dict(enumerate(want))
    assert {r.doc_id: r.component for r in groups} == dict(enumerate(components(want)))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(components(want))


def test_no_pair_is_missed_under_any_plan(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))
              for c in centres for _ in range(15)}
    want = {(a, b) for a in prints for b in prints
            if a != b and (a ^ b).bit_count() <= 3}
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    table = spark.createDataFrame(signed, "fp bigint")
    found = {(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_pairs(table).collect()}
    assert found | {(b, a) for a, b in found} == want and len(found) * 2 == len(want)


def test_thresholds_follow_the_estimates():
    groups = [list(range(16 * i, 16 * i + 16)) for i in range(4)]
    share = np.full(64, 0.5)
    even = simhash.plan_probes(groups, [2.0**-16] * 4, share, 10_000, 3)
    assert [t for _, t in even] == [0, 0, 0, 0]
    for same, n in (([0.5, 2.0**-16, 2.0**-16, 2.0**-16], 10**6), ([2.0**-16] * 4, 10**9)):
        plan = simhash.plan_probes(groups, same, share, n, 3)
        assert sum(t + 1 for _, t in plan) == 4 and [t for _, t in plan] != [0, 0, 0, 0]


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (2, "a b c"), (None, None)],
                                 "doc_id bigint, text string")
    got = sorted(simhash.group_near_duplicates(docs).select("doc_id", "component").collect(), key=str)
    assert [tuple(r) for r in got] == [(2, 2), (4, 2), (None, None), (None, None)]
    assert simhash.drop_near_duplicates(docs).count() == 3
    assert simhash.group_near_duplicates(no_documents(spark)).count() == 0
