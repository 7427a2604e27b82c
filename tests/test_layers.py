"""Layer jobs: landing, curation with stamps and upserts, metric merges, whole runs."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from qalake.plans import curated, gold, layers, quality
from qalake.plans.curated import CURATED_POSTS_SQL
from qalake.sources.raw import RAW_TABLES, read_export
from qalake.sources.storage import LAKE_ROOT_CONF, Lake
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.fixture()
def fresh_lake(spark):
    before = spark.conf.get(LAKE_ROOT_CONF)
    spark.conf.set(LAKE_ROOT_CONF, tempfile.mkdtemp(prefix="qalake-lake-"))
    yield
    spark.conf.set(LAKE_ROOT_CONF, before)


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_silver_posts_stamps_and_rerun(spark, small, fresh_lake):
    first = curated.silver_posts(spark, small)
    assert first.filter(F.col("load_date").isNull()).count() == 0
    assert_same(first.drop("load_date"), duck(small), CURATED_POSTS_SQL)
    again = curated.silver_posts(spark, small)
    assert _rows(again) == _rows(first)


def test_silver_upsert_batch(spark, small, fresh_lake):
    out = curated.silver_upsert_batch(spark, small)
    con = duck(small)
    older = CURATED_POSTS_SQL.replace("FROM posts", "FROM posts WHERE regexp_extract(src_file, "
                                      "'_(\\d+)/[^/]*$', 1) < '2021'")
    newer = CURATED_POSTS_SQL.replace("FROM posts", "FROM posts WHERE regexp_extract(src_file, "
                                      "'_(\\d+)/[^/]*$', 1) = '2021'")
    sql = (f"WITH o AS ({older}), n AS ({newer}) SELECT * FROM n "
           f"UNION ALL SELECT * FROM o WHERE id NOT IN (SELECT id FROM n)")
    assert_same(out.drop("load_date"), con, sql)
    only_new = {r[0] for r in con.sql(f"WITH o AS ({older}), n AS ({newer}) SELECT id FROM n "
                                      f"WHERE id NOT IN (SELECT id FROM o)").fetchall()}
    for r in out.select("id", "load_date").collect():
        assert (r["load_date"] is None) == (r["id"] in only_new)


def test_raw_ingest_replaces_and_keeps_rows(spark, small, fresh_lake):
    first = _rows(layers.raw_ingest_full(spark, small))
    second = _rows(layers.raw_ingest_full(spark, small))
    assert first == second
    con = duck(small)
    want = con.sql("SELECT regexp_extract(src_file, '([^/]*)/[^/]*$', 1) AS d, count(*) "
                   "FROM posts GROUP BY 1").fetchall()
    got = dict(first)
    for d, n in want:
        assert got[d] == n
    lake = curated.curated_lake(spark, small)
    landed = lake.read("raw", "posts_2020")
    assert "src_file" not in landed.columns
    src = (spark.read.parquet(os.path.join(small, "posts.parquet"))
           .filter(F.col("src_file").rlike("/posts_2020/[^/]*$")).drop("src_file"))
    assert landed.exceptAll(src).count() == 0 and src.exceptAll(landed).count() == 0


def test_light_ingest_normalizes_upload_names(spark, small, fresh_lake):
    got = dict(_rows(layers.raw_ingest_light(spark, small)))
    assert set(got) == {"posts_2020", "posts_2021", "votes_2020", "votes_2021"}
    lake = curated.curated_lake(spark, small, "light")
    v2020 = lake.read("raw", "votes_2020")
    assert "post_id" in v2020.columns and "postid" not in v2020.columns
    raw = spark.read.parquet(os.path.join(small, "votes_upload.parquet"))
    assert v2020.filter(F.col("post_id").isNull()).count() == raw.filter(
        F.col("postid").isNull()).count()


def test_gold_layer_fresh_equals_results_and_rerun(spark, small, fresh_lake):
    report = dict(_rows(layers.gold_layer_full(spark, small)))
    con = duck(small)
    assert report["post_counts_by_user"] == len(con.sql(gold.POST_COUNTS_BY_USER_SQL).fetchall())
    lake = curated.curated_lake(spark, small)
    table = lake.read("gold", "post_counts_by_user").drop("load_date")
    assert_same(table, con, gold.POST_COUNTS_BY_USER_SQL)
    before = {n: _rows(lake.read("gold", n).drop("load_date")) for n in report}
    assert dict(_rows(layers.gold_layer_full(spark, small))) == report
    after = {n: _rows(lake.read("gold", n).drop("load_date")) for n in report}
    assert before == after


def test_light_gold_keeps_one_null_id_row(spark, small, fresh_lake):
    layers.gold_layer_light(spark, small)
    layers.gold_layer_light(spark, small)
    lake = curated.curated_lake(spark, small, "light")
    t = lake.read("gold", "user_engagement")
    assert t.filter(F.col("id").isNull()).count() == 1


def test_full_run_twice_and_restart(spark, small, fresh_lake):
    once = _rows(layers.lakehouse_full_run(spark, small))
    twice = _rows(layers.lakehouse_full_run(spark, small))
    assert once == twice
    layers_seen = {r[0] for r in once}
    assert layers_seen == {"raw", "silver", "gold"}
    restarted = _rows(layers.lakehouse_restart_after_stop(spark, small))
    assert restarted == once
    for stop in (("raw", "posts_2020"), ("gold", "vote_stats_per_post")):
        root = tempfile.mkdtemp(prefix="qalake-drill-")
        lake = Lake(spark, root, "full")
        with pytest.raises(layers.StopRequested):
            layers.run_lakehouse(spark, small, "full", lake, stop_after=stop)
        resumed = _rows(layers.run_lakehouse(spark, small, "full", lake))
        assert resumed == once
        uninterrupted = Lake(spark, tempfile.mkdtemp(prefix="qalake-drill-"), "full")
        layers.run_lakehouse(spark, small, "full", uninterrupted)
        for name in ("posts", "votes", "users"):
            assert _rows(lake.read("silver", name).drop("load_date")) == _rows(
                uninterrupted.read("silver", name).drop("load_date"))
        for name in ("post_counts_by_user", "top_tags", "badges_summary"):
            assert _rows(lake.read("gold", name).drop("load_date")) == _rows(
                uninterrupted.read("gold", name).drop("load_date"))


def test_light_run(spark, small, fresh_lake):
    out = _rows(layers.lakehouse_light_run(spark, small))
    silver = {r[1]: r[2] for r in out if r[0] == "silver"}
    con = duck(small)
    assert silver["posts"] == con.sql(
        f"SELECT count(*) FROM ({curated.LIGHT_CURATED_POSTS_SQL})").fetchall()[0][0]
    assert silver["votes"] == con.sql(
        f"SELECT count(*) FROM ({curated.LIGHT_CURATED_VOTES_SQL})").fetchall()[0][0]


def test_schema_mismatch_stops_before_curation(spark, small, fresh_lake):
    bad = tempfile.mkdtemp(prefix="qalake-badraw-")
    for t in RAW_TABLES:
        shutil.copyfile(os.path.join(small, f"{t}.parquet"), os.path.join(bad, f"{t}.parquet"))
    votes = pq.read_table(os.path.join(small, "votes.parquet"))
    pq.write_table(votes.rename_columns(["Id"] + votes.column_names[1:]),
                   os.path.join(bad, "votes.parquet"))
    report = quality.raw_schema_check(spark, bad)
    statuses = {(r[0], r[1]): r[4] for r in report.collect()}
    assert statuses[("votes", "id")] == "missing" and statuses[("votes", "Id")] == "extra"
    with pytest.raises(quality.SchemaMismatch):
        layers.lakehouse_full_run(spark, bad)
    assert not curated.curated_lake(spark, bad).exists("silver", "posts")


def test_schema_check_all_ok(spark, small):
    assert {r[4] for r in quality.raw_schema_check(spark, small).collect()} == {"ok"}


def test_quarantine_splits_every_row(spark, small, fresh_lake):
    raw = spark.read.parquet(os.path.join(small, "posts.parquet"))
    clean, bad = quality.split_posts(raw)
    assert clean.count() + bad.count() == raw.count()
    stored = quality.quarantine_invalid_posts(spark, small)
    assert _rows(stored) == _rows(bad)
    checked = curated.curated_lake(spark, small).scoped("checked").read("silver", "posts")
    want = curated.curate(clean.withColumn("year", F.regexp_extract(
        "src_file", r"_(\d+)/[^/]*$", 1)).drop("src_file"))
    assert _rows(checked.drop("load_date")) == _rows(want)
    assert checked.filter(F.col("year") == "").count() == 0


def test_adhoc_sql(spark, small, fresh_lake):
    out = layers.adhoc_sql_over_layers(spark, small)
    assert out.count() == len(duck(small).sql(gold.USER_ENGAGEMENT_SQL).fetchall())
    n = layers.adhoc_sql_over_layers(spark, small, "SELECT count(*) FROM silver_posts").first()[0]
    assert n == len(duck(small).sql(CURATED_POSTS_SQL).fetchall())


def test_curated_tables_follow_changed_raw_files(spark, fresh_lake):
    folder = tempfile.mkdtemp(prefix="qalake-moving-")
    small = os.path.join(data_root(), "sf0.001")
    bigger = os.path.join(data_root(), "sf0.01")
    shutil.copyfile(os.path.join(small, "posts.parquet"), os.path.join(folder, "posts.parquet"))
    first = {r[0] for r in curated.load_curated(spark, folder, "posts").select("id").collect()}
    shutil.copyfile(os.path.join(bigger, "posts.parquet"), os.path.join(folder, "posts.parquet"))
    later = {r[0] for r in curated.load_curated(spark, folder, "posts").select("id").collect()}
    newer = {r[0] for r in spark.read.parquet(os.path.join(bigger, "posts.parquet"))
             .select("id").collect()}
    assert later == first | newer


def test_full_run_on_odd_tables_matches_sql_counts(spark, fresh_lake):
    raw = os.path.join(data_root(), "odd")
    report = {(r[0], r[1]): r[2] for r in layers.lakehouse_full_run(spark, raw).collect()}
    con = duck(raw)

    def n(sql):
        return con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]

    for t, sql in (("posts", curated.CURATED_POSTS_SQL), ("votes", curated.CURATED_VOTES_SQL),
                   ("comments", curated.CURATED_COMMENTS_SQL),
                   ("posthistory", curated.CURATED_POSTHISTORY_SQL),
                   ("users", curated.CURATED_USERS_SQL), ("badges", curated.CURATED_BADGES_SQL),
                   ("postlinks", curated.CURATED_POSTLINKS_SQL)):
        assert report[("silver", t)] == n(sql), t
    for t, sql in (("post_counts_by_user", gold.POST_COUNTS_BY_USER_SQL),
                   ("vote_stats_per_post", gold.VOTE_STATS_PER_POST_SQL),
                   ("top_tags", gold.TOP_TAG_SETS_SQL),
                   ("user_engagement", gold.USER_ENGAGEMENT_SQL),
                   ("badges_summary", gold.BADGES_SUMMARY_SQL)):
        assert report[("gold", t)] == n(sql), t
    raw_rows = sum(v for (layer, _), v in report.items() if layer == "raw")
    assert raw_rows == sum(n(f"SELECT * FROM {t}") for t in
                           ("posts", "votes", "comments", "posthistory", "users", "badges",
                            "postlinks"))


def test_reruns_over_unchanged_input_write_no_new_versions(spark, small, fresh_lake):
    from qalake.sources.storage import list_names
    lake = curated.curated_lake(spark, small)

    def versions():
        out = {}
        for layer in ("silver", "gold"):
            for t in lake.tables(layer):
                out[(layer, t)] = [n for n in list_names(spark, f"{lake.table_dir(layer, t)}/_commits")
                                   if n.startswith("v")]
        return out

    first = _rows(gold.post_counts_by_user_job(spark, small))
    layers.silver_layer_full(spark, small)
    report = _rows(layers.gold_layer_full(spark, small))
    before = versions()
    assert _rows(gold.post_counts_by_user_job(spark, small)) == first
    curated.silver_posts(spark, small)
    assert _rows(layers.silver_layer_full(spark, small))
    assert _rows(layers.gold_layer_full(spark, small)) == report
    assert versions() == before


def test_landing_without_rows_and_with_longer_names(spark, sf001, tmp_path):
    lake = Lake(spark, str(tmp_path), "landing")
    posts = read_export(spark, sf001, "posts")
    assert layers.land_by_dataset(lake, posts.filter("id < -5"), F.lit("posts_2020"), "posts") == {}
    layers.land_by_dataset(lake, posts, F.lit("posts_eu_2020"), "posts")
    assert layers.read_landed_table(lake, "posts").count() == posts.count()


def _export_with(folder, table, rows):
    """An export like the smallest one, with other rows in one table."""
    small = os.path.join(data_root(), "sf0.001")
    os.makedirs(folder)
    for t in RAW_TABLES:
        if t != table:
            shutil.copyfile(os.path.join(small, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    pq.write_table(rows, os.path.join(folder, f"{table}.parquet"))
    return str(folder)


def test_files_in_a_folder_named_like_the_table_are_curated(spark, small, fresh_lake, tmp_path):
    posts = pq.read_table(os.path.join(small, "posts.parquet"))
    at = posts.column_names.index("src_file")
    moved = pc.replace_substring(posts["src_file"], "posts_2019", "posts")
    raw = _export_with(tmp_path / "export", "posts", posts.set_column(at, "src_file", moved))
    lake = Lake(spark, str(tmp_path / "lake"), "full")
    layers.ingest_full(lake, raw)
    assert layers.read_landed_table(lake, "posts").count() == posts.num_rows
    with pytest.raises(ValueError):
        layers.land_by_dataset(lake, read_export(spark, raw, "comments"), F.lit("posts"), "comments")


def test_an_earlier_export_that_comes_back_counts_again(spark, small, fresh_lake, tmp_path):
    users = pq.read_table(os.path.join(small, "users.parquet"))
    path = tmp_path / "users.parquet"
    for views in (1, 2, 1):
        at = users.column_names.index("views")
        same = pa.array([views] * users.num_rows, users.schema.field(at).type)
        pq.write_table(users.set_column(at, "views", same), path)
        # The same file as before: name, size and time.
        os.utime(path, (views, views))
        found = curated.load_curated(spark, str(tmp_path), "users").select("views").distinct()
        assert [r[0] for r in found.collect()] == [views]
