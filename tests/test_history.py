"""Versions of posts and their state at a date, against DuckDB and a walk over the years."""

import os

import pytest
from pyspark.sql import functions as F

from qalake.plans import history
from qalake.sources.raw import read_export_with_year
from qalake.sources.storage import Lake
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_match_sql(spark, folder):
    raw = os.path.join(data_root(), folder)
    assert_same(history.posts_version_history(spark, raw), duck(raw),
                history.POSTS_VERSION_HISTORY_SQL)
    assert_same(history.posts_as_of_date(spark, raw), duck(raw), history.POSTS_AS_OF_DATE_SQL)


def test_versions_close_year_by_year(spark, sf001, tmp_path):
    posts = read_export_with_year(spark, sf001, "posts").dropDuplicates(["id"])
    base = spark.createDataFrame(posts.orderBy("id").limit(3).collect(), posts.schema)
    scores = {"": [1, 1, None], "2019": [1, 2, None], "2020": [5, 1, 0], "2021": [1, 1, None]}
    order = base.select("id").orderBy("id").collect()
    lake = Lake(spark, str(tmp_path), "full")
    for year, values in scores.items():
        score = F.create_map(*[F.lit(x) for row, v in zip(order, values, strict=True)
                               for x in (row.id, v)])
        rows = base.withColumn("year", F.lit(year)).withColumn("score", score[F.col("id")].cast("int"))
        history.add_versions(lake, rows.union(rows))
    found = lake.read("silver", history.HISTORY).orderBy("id", "version")
    want = [[(1, "", "2020"), (5, "2020", "2021"), (1, "2021", "")],
            [(1, "", "2019"), (2, "2019", "2020"), (1, "2020", "")],
            [(None, "", "2020"), (0, "2020", "2021"), (None, "2021", "")]]
    assert [tuple(r) for r in found.select("id", "version", "score", "valid_from", "valid_to").collect()
            ] == [(row.id, i + 1, *v) for row, versions in zip(order, want, strict=True)
                  for i, v in enumerate(versions)]
    with pytest.raises(ValueError):
        history.add_versions(lake, base.withColumn("year", F.lit("2020")))
