"""Lasting names, added years, changed columns: what stays, what changes, who can read it."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from qalake.plans import catalog, changes, curated, gold
from qalake.sources.storage import Lake, list_names
from tests.conftest import data_root
from tests.oracle import assert_same, duck

LATER_SESSION = """
import json, sys
from pyspark.sql import SparkSession
from qalake.plans import catalog
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate())
catalog.open_lake(spark, sys.argv[1])
spaces = [r[0] for r in spark.sql("SHOW NAMESPACES").collect()]
rows = [list(r) for r in catalog.described_tables(spark).collect()]
years = spark.sql("SELECT year, count(*) FROM silver.posts GROUP BY year").collect()
print("FOUND " + json.dumps([spaces, rows, [list(r) for r in years]]))
"""


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_another_process_reads_tables_by_name(spark, tmp_path):
    raw = os.path.join(data_root(), "odd")
    lake = Lake(spark, str(tmp_path / "lake"), "full")
    posts = curated.curated_in_flight(spark, raw, "posts")
    curated.write_curated(lake, "posts", posts)
    curated.write_curated(lake, "users", curated.curated_in_flight(spark, raw, "users"))
    gold.merge_metric(lake, "top_tags", gold.top_tag_sets(posts), ["tag"])
    out = subprocess.run([sys.executable, "-c", LATER_SESSION, lake.root, str(tmp_path / "warehouse")],
                         capture_output=True, text=True, check=True,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout
    spaces, rows, years = json.loads(out.split("FOUND ", 1)[1])
    assert {"silver", "gold"} <= set(spaces)
    want = {(layer, t, c, kind, lake.read(layer, t).count())
            for layer, t in (("silver", "posts"), ("silver", "users"), ("gold", "top_tags"))
            for c, kind in lake.read(layer, t).dtypes}
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert {tuple(y) for y in years} == {tuple(r) for r in posts.groupBy("year").count().collect()}


def test_names_of_others_are_not_replaced(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), "full")
    lake.write(spark.range(3), "gold", "guarded")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS gold")
    spark.sql(f"CREATE TABLE gold.guarded (a int) USING parquet LOCATION '{tmp_path}/other'")
    with pytest.raises(ValueError):
        catalog.open_lake(spark, lake.root)
    spark.sql("DROP TABLE gold.guarded")
    assert catalog.open_lake(spark, lake.root) == ["gold.guarded"]


def test_an_upsert_writes_only_the_years_it_touches(spark, tmp_path):
    schema = "id bigint, v string, year string"
    lake = Lake(spark, str(tmp_path), "full")
    first = [(1, "a", "2018"), (2, "b", "2019"), (3, "c", "2019"), (4, "d", "2020"), (5, "e", "")]
    curated.write_curated(lake, "t", spark.createDataFrame(first, schema))

    def files():
        data = f"{lake.table_dir('silver', 't')}/data"
        return {(y, w): list_names(spark, f"{data}/{y}/{w}")
                for y in list_names(spark, data) if "=" in y for w in list_names(spark, f"{data}/{y}")}

    before, was = files(), lake.commit_info("silver", "t")["values"]
    # One post moves from 2020 to 2021, one is new.
    later = [(4, None, "2021"), (6, "f", "2021")]
    curated.write_curated(lake, "t", spark.createDataFrame(later, schema))
    now = lake.commit_info("silver", "t")["values"]
    assert {y for y in now if now[y] == was.get(y)} == {"2018", "2019", ""} and "2020" not in now
    assert before.items() <= files().items()
    assert _rows(lake.read("silver", "t").select("id", "v", "year")) == _rows(
        spark.createDataFrame(first[:3] + first[4:] + later, schema))


def test_adding_a_year_equals_all_years_at_once(spark, sf001, tmp_path):
    lake = Lake(spark, str(tmp_path), "full")
    changes.run_lakehouse(spark, sf001, "full", lake, years=["2019", "2020"])
    old = {k: lake.current_version(*k) for k in changes.KEYS}
    report = {(r[0], r[1]): r for r in changes.add_years(lake, sf001, ["2021"]).collect()}
    con = duck(sf001)
    for t in ("posts", "votes", "comments", "posthistory", "users"):
        sql = getattr(curated, f"CURATED_{t.upper()}_SQL")
        if t != "users":
            sql = sql.replace(") q WHERE", ") q WHERE year BETWEEN '2019' AND '2021' AND").replace(
                ") r ", ") r WHERE year BETWEEN '2019' AND '2021'")
        assert_same(lake.read("silver", t).drop("load_date"), con, sql)
    for (layer, t), keys in changes.KEYS.items():
        before, after = ({tuple(r[k] for k in keys): r for r in lake.read(layer, t, v)
                          .drop("load_date").collect()} for v in (old[layer, t], None))
        r = report[layer, t]
        assert (r.rows_before, r.rows_after, r.added) == (
            len(before), len(after), len(after.keys() - before.keys())), r
        assert r.changed == sum(after[k] != v for k, v in before.items()), r
    again = changes.add_years(lake, sf001, ["2021"]).agg(F.sum("added"), F.sum("changed")).first()
    assert tuple(again) == (0, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_columns(spark, folder):
    raw = os.path.join(data_root(), folder)
    got = {r.id: r for r in changes.lakehouse_changed_columns(spark, raw).collect()}
    posts = curated.read_export_with_year(spark, raw, "posts")
    a = {r.id: r for r in curated.curate(posts.filter("year < '2021'").drop("content_license")).collect()}
    b = {r.id: r for r in curated.curate(posts.filter("year >= '2021'").drop("favorite_count")).collect()}
    assert got.keys() == a.keys() | b.keys()
    for i, row in got.items():
        want = (a[i].asDict() if i in a else {"favorite_count": None}) | {"content_license": None} | (
            b[i].asDict() if i in b else {})
        assert row.asDict() == want


def test_deleted_posts_leave_all_tables(spark, tmp_path):
    raw = os.path.join(data_root(), "odd")
    lake = Lake(spark, str(tmp_path), "full")
    changes.run_lakehouse(spark, raw, "full", lake)
    before = {t: lake.read(*t).drop("load_date").toPandas() for t in changes.KEYS}
    changes.remove_deleted_posts(lake)
    history = before["silver", "posthistory"].query("post_history_type_id in (12, 13)")
    last = history.sort_values(["creation_date", "id"]).groupby("post_id").tail(1)
    gone = set(last.query("post_history_type_id == 12").post_id)
    posts = before["silver", "posts"]
    gone |= set(posts[(posts.post_type_id == 2) & posts.parent_id.isin(gone)].id)
    assert gone & set(posts.id)
    for t, columns in {"posts": ["id"], "comments": ["post_id"], "votes": ["post_id"],
                       "postlinks": ["post_id", "related_post_id"], "users": []}.items():
        old = before["silver", t]
        stay = old[~old[columns].isin(gone).any(axis=1)] if columns else old
        assert sorted(stay.id) == sorted(r.id for r in lake.read("silver", t).select("id").collect())
    left = {t: lake.read("silver", t) for t in changes.FULL_TABLES}
    for name, result, *_ in changes.full_metrics(left):
        assert _rows(lake.read("gold", name).drop("load_date")) == _rows(result)
    versions = {t: lake.current_version(*t) for t in changes.KEYS}
    changes.remove_deleted_posts(lake)
    assert versions == {t: lake.current_version(*t) for t in changes.KEYS}
    rows = changes.compare_tables(lake, versions)
    assert all(r[2] == r[3] and r[4:] == (0, 0, 0) for r in rows)
