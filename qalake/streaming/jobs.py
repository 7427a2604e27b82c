"""Streaming jobs: curated votes, live counters, hourly and daily aggregates.

Each job follows arriving raw files and keeps lake tables current.  Rows are
deduplicated by id across batches with the curation survivor rule, and every
derived aggregate is recomputed only for the keys a batch touched (the hours,
days or posts of the rows that changed), so a batch costs work in proportion
to what it changed in the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import distinct_tag_tokens, utc_date
from qalake.plans.curated import curated_lake
from qalake.streaming.state import (
    BatchLog,
    merge_survivors,
    read_table_stream,
    replace_keys,
    run_until_caught_up,
    with_year,
)

VOTE_COLUMNS = ["id", "post_id", "vote_type_id", "creation_date", "user_id", "bounty_amount",
                "year"]
ALERT_THRESHOLD = 5


def _log(spark: SparkSession, raw_dir: str, name: str) -> BatchLog:
    return BatchLog(curated_lake(spark, raw_dir, "streams"), name)


def _run(spark: SparkSession, raw_dir: str, table: str, name: str, handler,
         max_files_per_trigger: int | None = None) -> BatchLog:
    stream = read_table_stream(spark, raw_dir, table, max_files_per_trigger)
    return run_until_caught_up(stream, _log(spark, raw_dir, name), handler)


# --- curated votes kept current ------------------------------------------

def _curated_votes_handler(log: BatchLog, batch: DataFrame, batch_id: int):
    after, _, _ = merge_survivors(log.read("votes"), with_year(batch))
    return {"votes": after}


def votes_stream_to_silver(spark: SparkSession, raw_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Upserts arriving raw votes into the curated votes table, batch by batch."""
    log = _run(spark, raw_dir, "votes", "votes_to_silver", _curated_votes_handler,
               max_files_per_trigger)
    return log.read("votes").select(*VOTE_COLUMNS)


# --- per-post vote counters ------------------------------------------------

def _vote_delta(rows: DataFrame, sign: int) -> DataFrame:
    v = rows.filter(F.col("post_id").isNotNull() & F.col("vote_type_id").isin(2, 3))
    return v.select("post_id", (F.when(F.col("vote_type_id") == 2, sign).otherwise(0)).alias("du"),
                    (F.when(F.col("vote_type_id") == 3, sign).otherwise(0)).alias("dd"))


def _vote_counts_handler(log: BatchLog, batch: DataFrame, batch_id: int):
    after, old, new = merge_survivors(log.read("votes"), with_year(batch))
    delta = (_vote_delta(new, 1).unionByName(_vote_delta(old, -1))
             .groupBy("post_id").agg(F.sum("du").alias("du"), F.sum("dd").alias("dd")))
    counts = log.read("counts")
    if counts is None:
        merged = delta.select("post_id", F.col("du").cast("bigint").alias("upvotes"),
                              F.col("dd").cast("bigint").alias("downvotes"))
    else:
        j = counts.join(delta, "post_id", "full_outer")
        merged = j.select("post_id",
                          (F.coalesce("upvotes", F.lit(0)) + F.coalesce("du", F.lit(0)))
                          .cast("bigint").alias("upvotes"),
                          (F.coalesce("downvotes", F.lit(0)) + F.coalesce("dd", F.lit(0)))
                          .cast("bigint").alias("downvotes"))
    merged = merged.filter((F.col("upvotes") + F.col("downvotes")) > 0)
    return {"votes": after, "counts": merged}


def vote_counts_stream(spark: SparkSession, raw_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-post up and down vote counts, updated by the change each batch makes.

    A vote seen again adds nothing; a vote whose survivor row changes moves its
    count from the old post or type to the new one.
    """
    log = _run(spark, raw_dir, "votes", "vote_counts", _vote_counts_handler,
               max_files_per_trigger)
    c = log.read("counts")
    return c.select("post_id", "upvotes", "downvotes",
                    (F.col("upvotes") + F.col("downvotes")).alias("total_votes"))


# --- comments per hour -------------------------------------------------------

def _hour_start(ts: str) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def _hourly_handler(log: BatchLog, batch: DataFrame, batch_id: int):
    after, old, new = merge_survivors(log.read("comments"), with_year(batch))
    affected = (old.unionByName(new).filter(F.col("creation_date").isNotNull())
                .select(_hour_start("creation_date").alias("window_start")).distinct())
    recomputed = (after.filter(F.col("creation_date").isNotNull())
                  .withColumn("window_start", _hour_start("creation_date"))
                  .join(affected, "window_start", "left_semi")
                  .groupBy("window_start")
                  .agg(F.count(F.lit(1)).alias("comments"),
                       F.count_distinct("user_id").alias("commenters")))
    return {"comments": after,
            "hourly": replace_keys(log.read("hourly"), affected, recomputed, ["window_start"])}


def comments_per_hour_stream(spark: SparkSession, raw_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Comments and commenters per UTC hour; late comments update their own hour."""
    log = _run(spark, raw_dir, "comments", "comments_per_hour", _hourly_handler,
               max_files_per_trigger)
    h = log.read("hourly")
    return h.select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "comments", "commenters")


# --- new questions per day and tag -----------------------------------------------

def _question_days(rows: DataFrame) -> DataFrame:
    return (rows.filter((F.col("post_type_id") == 1) & F.col("creation_date").isNotNull())
            .select(utc_date("creation_date").alias("day")))


def _daily_tags_handler(log: BatchLog, batch: DataFrame, batch_id: int):
    after, old, new = merge_survivors(log.read("posts"), with_year(batch))
    affected = _question_days(old.unionByName(new)).distinct()
    q = (after.filter((F.col("post_type_id") == 1) & F.col("creation_date").isNotNull())
         .select(utc_date("creation_date").alias("day"), "tags")
         .join(affected, "day", "left_semi"))
    recomputed = (q.select("day", F.explode(distinct_tag_tokens("tags")).alias("tag"))
                  .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("questions")))
    return {"posts": after,
            "daily": replace_keys(log.read("daily"), affected, recomputed, ["day"])}


def trending_tags_daily_stream(spark: SparkSession, raw_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """New questions per UTC day and single tag, each question id counted once."""
    log = _run(spark, raw_dir, "posts", "trending_tags_daily", _daily_tags_handler,
               max_files_per_trigger)
    return log.read("daily").select("day", "tag", "questions")


# --- latest revision per post ----------------------------------------------------

def _latest_revision_handler(log: BatchLog, batch: DataFrame, batch_id: int):
    after, old, new = merge_survivors(log.read("history"), with_year(batch))
    affected = old.unionByName(new).select("post_id").distinct()
    recomputed = (after.join(affected, "post_id", "left_semi").groupBy("post_id")
                  .agg(F.count(F.lit(1)).alias("revisions"),
                       F.max("creation_date").alias("last_revision_at"),
                       F.max_by("post_history_type_id", F.struct("creation_date", "id"))
                       .alias("last_revision_type")))
    return {"history": after,
            "latest": replace_keys(log.read("latest"), affected, recomputed, ["post_id"])}


def posthistory_latest_revision_stream(spark: SparkSession, raw_dir: str,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per post: revisions so far, time and type of the latest one."""
    log = _run(spark, raw_dir, "posthistory", "latest_revision", _latest_revision_handler,
               max_files_per_trigger)
    return log.read("latest").select("post_id", "revisions", "last_revision_at",
                                     "last_revision_type")


# --- hot post alerts ---------------------------------------------------------

def _post_days(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("post_id").isNotNull() & F.col("vote_type_id").isin(2, 3))
            .select("post_id", utc_date("creation_date").alias("day")))


def _alerts_handler(log: BatchLog, batch: DataFrame, batch_id: int):
    after, old, new = merge_survivors(log.read("votes"), with_year(batch))
    affected = _post_days(old.unionByName(new)).distinct()
    v = (after.filter(F.col("post_id").isNotNull() & F.col("vote_type_id").isin(2, 3))
         .withColumn("day", utc_date("creation_date"))
         .join(affected, ["post_id", "day"], "left_semi"))
    recomputed = v.groupBy("post_id", "day").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("vote_type_id") == 3).alias("downvotes"))
    crossed = recomputed.filter(F.col("votes") >= ALERT_THRESHOLD)
    alerts = log.read("alerts")
    if alerts is not None:
        # Corrected votes can take a day below the threshold and back: no second alert.
        crossed = crossed.join(alerts, ["post_id", "day"], "left_anti")
    fresh = crossed.select("post_id", "day", "votes", F.lit(batch_id).alias("batch_id"))
    return {"votes": after,
            "post_days": replace_keys(log.read("post_days"), affected, recomputed,
                                      ["post_id", "day"]),
            "alerts": fresh if alerts is None else alerts.unionByName(fresh)}


def hot_post_vote_alerts(spark: SparkSession, raw_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Post-days with at least five up or down votes.

    Each batch appends an alert for every post-day that first reaches the
    threshold to the ``alerts`` table; the result lists every hot post-day.
    """
    log = _run(spark, raw_dir, "votes", "hot_post_alerts", _alerts_handler,
               max_files_per_trigger)
    hot = log.read("post_days").filter(F.col("votes") >= ALERT_THRESHOLD)
    return hot.select("post_id", "day", "votes",
                      (F.col("downvotes") / F.col("votes")).alias("downvote_share"))


# --- hourly votes with a lateness allowance ------------------------------------------

def votes_hourly_with_watermark(spark: SparkSession, raw_dir: str, lateness: str = "1 day",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly vote counts, each hour closed once event time passes it by ``lateness``.

    A true event-time aggregation: votes are deduplicated by id within the
    watermark, counted in one-hour windows held in the state store, and an
    hour is written to the output only when closed; rows arriving after their
    hour closed are dropped.  The file sink and checkpoint make the output
    exactly-once across restarts.
    """
    log = _log(spark, raw_dir, "votes_hourly_watermark")
    out = f"{log.base}/output"
    stream = read_table_stream(spark, raw_dir, "votes", max_files_per_trigger)
    hourly = (stream.withWatermark("creation_date", lateness)
              .dropDuplicatesWithinWatermark(["id"])
              .groupBy(F.window("creation_date", "1 hour"))
              .agg(F.count(F.lit(1)).alias("votes"),
                   F.count_if(F.col("vote_type_id") == 2).alias("upvotes"),
                   F.count_if(F.col("vote_type_id") == 3).alias("downvotes"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "votes", "upvotes", "downvotes"))
    query = (hourly.writeStream.outputMode("append").format("parquet")
             .option("path", out).option("checkpointLocation", log.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, votes bigint, "
                             "upvotes bigint, downvotes bigint").parquet(out)
