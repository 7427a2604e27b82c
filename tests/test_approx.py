"""Estimates checked against exact answers at their stated error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from qalake.functions.columns import tag_tokens
from qalake.plans import approx
from qalake.plans.curated import load_curated
from tests.conftest import data_root
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request):
    return os.path.join(data_root(), request.param)


def test_distinct_voters_per_post(spark, raw):
    got = {r[0]: r[1] for r in approx.approx_distinct_voters_per_post_job(spark, raw).collect()}
    exact = dict(duck(raw).sql(approx.EXACT_DISTINCT_VOTERS_PER_POST_SQL).fetchall())
    assert set(got) == set(exact)
    close = 0
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.10 * n, 1)
        close += abs(got[k] - n) <= max(0.05 * n, 1)
    assert close >= 0.95 * len(exact)


def test_monthly_distinct_voters(spark, raw):
    got = {r[0]: (r[1], r[2]) for r in approx.approx_monthly_distinct_voters_job(spark, raw)
           .collect()}
    exact = {m: (v, d) for m, v, d in duck(raw).sql(approx.EXACT_MONTHLY_DISTINCT_VOTERS_SQL)
             .fetchall()}
    assert set(got) == set(exact)
    for m, (votes, voters) in exact.items():
        assert got[m][0] == votes
        assert abs(got[m][1] - voters) <= max(0.02 * voters, 1)


def test_answer_score_quantiles(spark, raw):
    posts = load_curated(spark, raw, "posts")
    q = posts.filter(F.col("post_type_id") == 1).select(
        F.col("id").alias("parent_id"), F.array_distinct(tag_tokens("tags")).alias("t"))
    scores = (posts.filter((F.col("post_type_id") == 2) & F.col("score").isNotNull())
              .join(q, "parent_id").select(F.explode("t").alias("tag"), "score")
              .groupBy("tag").agg(F.collect_list("score").alias("s")))
    exact = {r[0]: sorted(r[1]) for r in scores.collect()}
    got = approx.approx_answer_score_quantiles_by_tag_job(spark, raw).collect()
    assert {r["tag"] for r in got} == set(exact)
    for r in got:
        s = exact[r["tag"]]
        n = len(s)
        assert r["answers"] == n
        for f, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in s
            below = sum(x < v for x in s)
            at_or_below = sum(x <= v for x in s)
            assert below <= f * n + 0.01 * n and at_or_below >= f * n - 0.01 * n


def test_heavy_hitters(spark, raw):
    posts = load_curated(spark, raw, "posts")
    uses = (posts.filter(F.col("post_type_id") == 1)
            .select(F.explode(tag_tokens("tags")).alias("tag")).groupBy("tag").count())
    exact = {r[0]: r[1] for r in uses.collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in approx.approx_heavy_hitter_tags_job(spark, raw).collect()}
    for tag, n in exact.items():
        if n >= 0.005 * total:
            assert tag in got
        if n < 0.004 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total


def test_stratified_sample(spark, raw):
    posts = load_curated(spark, raw, "posts")
    sample = approx.stratified_post_sample_job(spark, raw)
    rows = sample.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    assert sample.exceptAll(posts).count() == 0
    sizes = dict(posts.groupBy("year").count().collect())
    taken = dict(sample.groupBy("year").count().collect())
    for year, n in sizes.items():
        k = taken.get(year, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2
    again = approx.stratified_post_sample_job(spark, raw)
    assert sorted(r["id"] for r in again.collect()) == sorted(r["id"] for r in rows)
