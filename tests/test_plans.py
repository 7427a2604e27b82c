"""Plan shape: work stays in the JVM, filters reach the scan, top-k is bounded."""

import os

from qalake.plans import analytics, gold
from qalake.plans.curated import curated_in_flight, load_curated
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_metric_plans(spark):
    raw = os.path.join(data_root(), "sf0.001")
    posts = load_curated(spark, raw, "posts")
    for df in (gold.top_tags(posts), gold.trending_topics_by_month(posts),
               analytics.tag_cooccurrence_pairs(posts), analytics.answer_rate_by_tag(posts)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    raw = os.path.join(data_root(), "sf0.001")
    posts = load_curated(spark, raw, "posts")
    plan = _plan(gold.post_counts_by_user(gold.posts_since_year(posts)))
    assert "PushedFilters: [IsNotNull(score), IsNotNull(owner_user_id)" in plan or (
        "IsNotNull(owner_user_id)" in plan and "PushedFilters" in plan)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "body" not in scan and "ReadSchema: struct<post_type_id:int" in scan


def test_top_k_is_take_ordered(spark):
    raw = os.path.join(data_root(), "sf0.001")
    posts = load_curated(spark, raw, "posts")
    assert "TakeOrderedAndProject" in _plan(gold.top_tag_sets(posts))


def test_survivor_dedup_aggregates_partially(spark):
    raw = os.path.join(data_root(), "sf0.001")
    plan = _plan(curated_in_flight(spark, raw, "votes"))
    assert plan.count("Aggregate") >= 2
    assert "Window" not in plan


def test_exact_median_on_large_and_small_groups(spark):
    import random

    from pyspark.sql import functions as F

    from qalake.operators.ranking import exact_median
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 400)), i) for i in range(5001)]
    rows += [("hot2", float(v), 10_000 + i) for i, v in enumerate([7.0] * 3000 + [1.0] * 2000)]
    rows += [("one", 2.5, 20_000), ("two", 1.0, 20_001), ("two", 4.0, 20_002)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v", "id", accuracy=100).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(r[1] for r in rows if r[0] == g)
        n = len(vals)
        want[g] = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert got == want
    assert df.select(F.count_distinct("g")).first()[0] == len(got)
