"""Decontamination against a plain search for every window."""

import re

import numpy as np
import pytest

from qalake.llm import contamination as c
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        for s in range(max(1, len(p) - window + 1) if p else 0):
            w = p[s:s + window]
            for at in range(len(doc) - len(w) + 1):
                if doc[at:at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [c.BLOCK_BYTES, 200])
def test_equals_plain_search(spark, block_bytes):
    items = [(i, prose(i, 8 + 5 * i)) for i in range(9)]
    items += [(20, "river Stone"), (21, ""), (22, None), (3, "beta gamma 42"), (None, "x1 x1 x1")]
    texts = [*ODD_TEXTS, *(prose(100 + i, 60) for i in range(12)), prose(5, 33), "river stone",
             prose(1, 40) + prose(8, 48) + prose(2, 60), prose(8, 30) + prose(8, 48)]
    docs = documents(spark, texts)
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = c.find_contamination(docs, table, into="found", block_bytes=block_bytes).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        n, hit, names = expected(row.text, [(i, t) for i, t in items if i is not None])
        _, hit, _ = expected(row.text, items)
        assert (row.found.n_words, row.found.n_hit, row.found["items"]) == (n, hit, names)
        assert row.found.contaminated == (hit > 0 and 20 * hit >= n)
    kept = c.drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.found.contaminated for r in found)


def test_empty_tables(spark):
    docs, none = documents(spark, ODD_TEXTS), no_documents(spark)
    items = none.selectExpr("doc_id item_id", "text")
    assert c.find_contamination(none, items, into="found").count() == 0
    assert c.drop_contaminated(docs, items).count() == docs.count()


def test_suffix_array_orders_suffixes():
    ids = np.random.default_rng(1).integers(0, 4, 500)
    order = c.suffix_array(ids, 40).tolist()
    padded = [*ids.tolist(), *[0] * 80]
    keys = [padded[i:i + 40] for i in order]
    assert sorted(order) == list(range(500)) and keys == sorted(keys)
