"""Personal data against plain regular expressions.  All persons and numbers are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from qalake.llm import personal_data as p
from qalake.llm.jobs import personal_data_spans
from tests.llm.rows import ODD_TEXTS, documents, no_documents, prose

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_check(kind, value):
    d = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(n) <= 255 for n in value.split("."))
    if kind == "card":
        doubled = [n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(d[::-1])]
        return 13 <= len(d) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(d) <= 15


def plain_spans(text):
    return [(m.start(), m.end(), kind) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if plain_check(kind, m[0])]


def test_forms_equal_plain_search(spark):
    rng = random.Random(8)
    alphabet = ["a@b.c", "@", ".", "-", " ", "+", "1", "25", "255", "256.", "x_", "(", ")", "é", "😀",
                "4111111111111111", "00", "\n", "+1 (555) 010-", "192.0.2.1"]
    drawn = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(3, 40))) for _ in range(600)]
    made = ["a@b.c_d@e.f@g.h", "1.2.3.4.5.6.7.8.9", "4111 1111-1111 1111", "+1 (555) 010-0000 000 0000",
            "0001.02.3.0255", "é😀 x@y.zz"]
    texts = [*ODD_TEXTS, *made, *drawn]
    rows = p.find_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        got = [(s.start, s.stop, s.kind) for s in row.spans if s.kind in PLAIN]
        assert got == plain_spans(texts[row.doc_id]), texts[row.doc_id]
    assert p.find_personal_data(no_documents(spark)).count() == 0


def test_long_runs_stay_cheap(spark):
    size = 300_000
    texts = ["a" * size, "1" * size, "1." * size, "a@" + "b." * size, "+1" + " " * size, "1 " * size,
             "Ab " * size, "(1" * size]
    assert p.find_personal_data(documents(spark, texts)).count() == len(texts) + 1


def test_agreeing_labelers_add_names_and_numbers(spark):
    rng = random.Random(3)
    names = ["Anna Kowalska", "Peter J. Novak", "María Ibarra"]
    personal = [f"Please call me. Contact {rng.choice(names)}, phone 555-010-{i:04}" for i in range(40)]
    other = [t for i in range(40) for t in (
        f"The North River is 555 010 {i:04} km long, order 555-010-{i:04}", f"ISBN 978-0-00-{i:06}",
        f"See The New York of {i}. On 2020-01-02 the Big House fell", prose(i, 30))]
    rows = p.find_personal_data(documents(spark, personal + other)).withColumn(
        "kinds", F.transform("spans", lambda s: s.kind)).collect()
    for row in rows:
        assert (sorted(row.kinds) == ["name", "number"]) == (row.doc_id < len(personal)), row
        assert row.doc_id < len(personal) or not row.kinds


def test_a_labeler_that_guesses_loses_its_weight():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.5])
    votes = np.where((rng.random((4000, 4)) < right) == truth[:, None], 1, -1)
    votes[rng.random((4000, 4)) < 0.2] = 0
    found = p.fit_labelers(votes, np.ones(4000))
    best = votes @ np.log(right / (1 - right)) > np.log(0.7 / 0.3)
    assert ((found > 0.5) == truth).mean() > (best == truth).mean() - 0.01
    weights = p.fit_classifier(np.column_stack([np.ones(4000), votes]), found, np.ones(4000))
    assert abs(weights[4]) < 0.2 * min(weights[1:4])


def test_listed_columns(spark, tmp_path):
    texts = ["+1 555 010 0000 and a@b.c", None, "4111111111111111, 192.0.2.1 x@y.z"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    assert found[0].spans == "email:20:25,phone:0:15" and found[1].spans == ""
    assert found[2].spans == "email:28:33,ip:18:27,card:0:16"
    assert [found[2][c] for c in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 1, 1, 0]
