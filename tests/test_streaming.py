"""Streaming jobs: several arriving files, a stop and a resume, equal to batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from qalake.functions.columns import distinct_tag_tokens, utc_date
from qalake.plans import gold
from qalake.plans.curated import curated_in_flight
from qalake.streaming import jobs
from tests.conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def arriving(spark, request):
    """An export folder whose tables arrive as four files each; two are there at first."""
    src = os.path.join(data_root(), request.param)
    root = tempfile.mkdtemp(prefix="qalake-stream-")
    later = {}
    for table in ("votes", "comments", "posts", "posthistory"):
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        # Rows are spread over files out of order, so late and repeated rows
        # land in different batches.
        order = sorted(range(t.num_rows), key=lambda i: (i * 7919) % t.num_rows)
        t = t.take(order)
        folder = os.path.join(root, f"{table}.parquet")
        os.makedirs(folder)
        step = (t.num_rows + 3) // 4
        parts = [t.slice(i * step, step) for i in range(4)]
        for i, part in enumerate(parts[:2]):
            pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        later[table] = (folder, parts[2:])
    return root, later, src


def _arrive_rest(later, table):
    folder, parts = later[table]
    for i, part in enumerate(parts, start=2):
        path = os.path.join(folder, f"part-{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def test_votes_stream_resumes_to_curated_table(spark, arriving):
    root, later, src = arriving
    first = jobs.votes_stream_to_silver(spark, root, max_files_per_trigger=1)
    assert first.count() > 0
    _arrive_rest(later, "votes")
    final = jobs.votes_stream_to_silver(spark, root, max_files_per_trigger=1)
    want = curated_in_flight(spark, src, "votes")
    assert _rows(final) == _rows(want)
    again = jobs.votes_stream_to_silver(spark, root, max_files_per_trigger=1)
    assert _rows(again) == _rows(want)


def test_vote_counts_stream(spark, arriving):
    root, later, src = arriving
    _arrive_rest(later, "votes")
    got = jobs.vote_counts_stream(spark, root, max_files_per_trigger=1)
    want = gold.vote_stats_per_post(curated_in_flight(spark, src, "votes"))
    assert _rows(got) == _rows(want)


def test_comments_per_hour_stream(spark, arriving):
    root, later, src = arriving
    jobs.comments_per_hour_stream(spark, root, max_files_per_trigger=1)
    _arrive_rest(later, "comments")
    got = jobs.comments_per_hour_stream(spark, root, max_files_per_trigger=2)
    c = curated_in_flight(spark, src, "comments")
    ws = F.timestamp_seconds(F.floor(F.unix_seconds("creation_date") / 3600) * 3600)
    want = (c.groupBy(ws.alias("ws")).agg(F.count(F.lit(1)), F.count_distinct("user_id"))
            .select("ws", F.col("ws") + F.expr("INTERVAL 1 HOUR"), "count(1)",
                    "count(DISTINCT user_id)"))
    assert _rows(got) == _rows(want)


def test_trending_tags_daily_stream(spark, arriving):
    root, later, src = arriving
    _arrive_rest(later, "posts")
    got = jobs.trending_tags_daily_stream(spark, root, max_files_per_trigger=1)
    p = curated_in_flight(spark, src, "posts")
    want = (p.filter((F.col("post_type_id") == 1) & F.col("creation_date").isNotNull())
            .select(utc_date("creation_date").alias("day"),
                    F.explode(distinct_tag_tokens("tags")).alias("tag"))
            .groupBy("day", "tag").count())
    assert _rows(got) == _rows(want)


def test_latest_revision_stream(spark, arriving):
    root, later, src = arriving
    _arrive_rest(later, "posthistory")
    got = jobs.posthistory_latest_revision_stream(spark, root, max_files_per_trigger=1)
    h = curated_in_flight(spark, src, "posthistory")
    want = h.groupBy("post_id").agg(
        F.count(F.lit(1)), F.max("creation_date"),
        F.max_by("post_history_type_id", F.struct("creation_date", "id")))
    assert _rows(got) == _rows(want)


def test_hot_post_alerts(spark, arriving):
    root, later, src = arriving
    _arrive_rest(later, "votes")
    got = jobs.hot_post_vote_alerts(spark, root, max_files_per_trigger=1)
    v = gold.up_down_votes(curated_in_flight(spark, src, "votes"))
    want = (v.groupBy("post_id", utc_date("creation_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("vote_type_id") == 3).alias("d"))
            .filter(F.col("n") >= 5).select("post_id", "day", "n", F.col("d") / F.col("n")))
    assert _rows(got) == _rows(want)


def test_a_day_that_gets_hot_again_is_alerted_once(spark):
    root = tempfile.mkdtemp(prefix="qalake-hot-")
    upvotes = [(i, 2, "2019") for i in range(5)]
    # The first vote is corrected to another type, then a sixth vote arrives.
    for votes in (upvotes, [(0, 5, "2020")], [(5, 2, "2020")]):
        rows = [(i, 7, kind, f"bronze/votes_{year}/f.parquet") for i, kind, year in votes]
        (spark.createDataFrame(rows, "id bigint, post_id bigint, vote_type_id int, src_file string")
         .withColumn("creation_date", F.timestamp_seconds(F.lit(1_550_000_000)))
         .withColumn("user_id", F.lit(None).cast("bigint"))
         .withColumn("bounty_amount", F.lit(None).cast("int"))
         .coalesce(1).write.mode("append").parquet(f"{root}/votes.parquet"))
        hot = jobs.hot_post_vote_alerts(spark, root).count()
        assert hot == (0 if votes[0][1] == 5 else 1)
    log = jobs._log(spark, root, "hot_post_alerts")
    assert log.read("alerts").count() == 1


def test_hourly_watermark_counts_closed_hours(spark, arriving):
    root, later, src = arriving
    _arrive_rest(later, "votes")
    got = jobs.votes_hourly_with_watermark(spark, root, max_files_per_trigger=1).collect()
    assert got
    v = curated_in_flight(spark, src, "votes")
    exact = {r[0]: r[1] for r in v.groupBy(
        F.timestamp_seconds(F.floor(F.unix_seconds("creation_date") / 3600) * 3600)).count()
        .collect()}
    hours = [r["window_start"] for r in got]
    assert len(hours) == len(set(hours))
    for r in got:
        assert r["votes"] <= exact[r["window_start"]]
