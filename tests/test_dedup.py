"""Survivors of wide rows: the same as by comparing whole rows, and fewer rows shuffled."""

import random

import pytest

from qalake.operators import dedup

SCHEMA = "id bigint, score int, body string, title string, year string"
ORDER = ["year", "score", "body", "title"]


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_equals_comparing_whole_rows(spark, monkeypatch, most):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_KEYS", most)
    rng = random.Random(6)
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, 1, 2]), rng.choice([None, "", "x", "y"]),
             rng.choice([None, "t", "u"]), rng.choice(["", "2020", "2021"])) for _ in range(300)]
    df = spark.createDataFrame(rows + rows[:40] + [(100 + i, 1, "z", None, "2020") for i in range(50)],
                               SCHEMA).repartition(4)
    want = sorted(map(str, dedup.keep_survivor(df, ["id"], ORDER).collect()))
    got = dedup.keep_survivor_of_wide_rows(df, "id", ORDER, ["body"])
    assert got.columns == df.columns and sorted(map(str, got.collect())) == want
    assert dedup.keep_survivor_of_wide_rows(df.filter("id < 0"), "id", ORDER, ["body"]).count() == 0


def test_rows_of_unique_keys_are_not_shuffled(spark, tmp_path):
    spark.range(1000).selectExpr("id", "1 AS score", "repeat('x', 100) AS body", "'t' AS title",
                                 "'2020' AS year").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    kept = dedup.keep_survivor_of_wide_rows(df, "id", ORDER, ["body"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    alone, tied = plan.split("Union")[1].split("SortAggregate", 1)
    assert "BroadcastHashJoin" in alone and "Exchange hashpartitioning" not in alone
    assert "Exchange hashpartitioning" in tied
