"""Metric tables computed from the curated layer.

Two variants publish metrics.  The *full* variant counts posts from 2020 on
and publishes post_counts_by_user, vote_stats_per_post, top_tag_sets (its
``top_tags`` table: whole tag strings), user_engagement and badges_summary.
The *light* variant looks at 2021 posts and publishes post_counts_by_user,
top_tags (single tags), user_activity (its ``user_engagement`` table) and
trending_topics_by_month.  Every metric is an aggregate computed once and
merged into its table on the metric's key; keys missing from a newer result are
kept, as a merge never deletes.

All aggregates are plain ``groupBy`` plans: Spark aggregates partially before
the shuffle, so a hot key (a bot owning a tenth of all posts, one post taking a
tenth of all votes) costs one partial row per task, not a skewed task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import digits_to_long, month_name_es, tag_tokens, utc_month
from qalake.operators.merge import STAMP, upsert, with_target_keys
from qalake.plans.curated import SILVER, CURATED_CTES_SQL, curated_lake, load_curated
from qalake.sources.storage import Lake, path_exists, read_text, write_text

GOLD = "gold"
RESULTS = "results"
TOP_K = 1000


# --- filters on curated tables ------------------------------------------

def posts_since_year(posts: DataFrame, year: str = "2020") -> DataFrame:
    """Posts whose file year is at least ``year`` (as text), with score and owner."""
    return posts.filter((F.col("year") >= year) & F.col("score").isNotNull()
                        & F.col("owner_user_id").isNotNull())


def posts_in_year(posts: DataFrame, year: str = "2021") -> DataFrame:
    """Posts of exactly one file year, with score and owner."""
    return posts.filter((F.col("year") == year) & F.col("score").isNotNull()
                        & F.col("owner_user_id").isNotNull())


def up_down_votes(votes: DataFrame) -> DataFrame:
    """Up (2) and down (3) votes on a known post."""
    return votes.filter(F.col("post_id").isNotNull() & F.col("vote_type_id").isin(2, 3))


def tagged_questions(posts: DataFrame) -> DataFrame:
    """Questions whose tags are neither NULL nor empty."""
    return posts.filter((F.col("post_type_id") == 1) & F.col("tags").isNotNull()
                        & (F.col("tags") != ""))


def reputable_users(users: DataFrame) -> DataFrame:
    """Users whose cleaned reputation is above zero, with it as a whole number."""
    return (users.filter(F.col("id").isNotNull())
            .withColumn("reputation", digits_to_long("reputation"))
            .filter(F.col("reputation") > 0))


def top_k(df: DataFrame, measure: str, key: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the highest ``measure``, ties by ``key`` ascending.

    Planned as a bounded take-ordered, never a global sort.
    """
    return df.orderBy(F.desc(measure), F.asc(key)).limit(k)


# --- metrics ------------------------------------------------------------

def post_counts_by_user(posts: DataFrame) -> DataFrame:
    """Per owner: questions (type 1), answers (type 2) and posts of any type."""
    return (posts.groupBy(F.col("owner_user_id").alias("id"))
            .agg(F.count_if(F.col("post_type_id") == 1).alias("num_questions"),
                 F.count_if(F.col("post_type_id") == 2).alias("num_answers"),
                 F.count(F.lit(1)).alias("total_posts")))


def vote_stats_per_post(votes: DataFrame) -> DataFrame:
    """Per voted post: up votes, down votes and both."""
    return (up_down_votes(votes).groupBy("post_id")
            .agg(F.count_if(F.col("vote_type_id") == 2).alias("upvotes"),
                 F.count_if(F.col("vote_type_id") == 3).alias("downvotes"),
                 F.count(F.lit(1)).alias("total_votes")))


def top_tag_sets(posts: DataFrame, min_questions: int = 5, k: int = TOP_K) -> DataFrame:
    """Most asked whole tag strings, unsplit, among questions from 2020 on."""
    counts = (tagged_questions(posts_since_year(posts)).groupBy(F.col("tags").alias("tag"))
              .agg(F.count(F.lit(1)).alias("num_questions"))
              .filter(F.col("num_questions") >= min_questions))
    return top_k(counts, "num_questions", "tag", k)


def top_tags(posts: DataFrame, min_questions: int = 5, k: int = TOP_K,
             year: str = "2021") -> DataFrame:
    """Most used single tags among one year's questions; a tag repeated in one
    string counts twice."""
    tokens = (tagged_questions(posts_in_year(posts, year))
              .select(F.explode(tag_tokens("tags")).alias("tag")))
    counts = (tokens.groupBy("tag").agg(F.count(F.lit(1)).alias("num_questions"))
              .filter(F.col("num_questions") >= min_questions))
    return top_k(counts, "num_questions", "tag", k)


def user_engagement(users: DataFrame, posts: DataFrame, comments: DataFrame,
                    votes: DataFrame, badges: DataFrame) -> DataFrame:
    """Per reputable user: posts since 2020, comments, votes cast and badges, 0 when none.

    Each source is aggregated to one row per user before the joins, so the
    joins never fan out and each side shuffles only its per-user counts.
    """
    base = reputable_users(users).select("id")
    n_posts = (posts_since_year(posts).groupBy(F.col("owner_user_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("total_posts")))
    n_comments = (comments.filter(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
                  .groupBy(F.col("user_id").alias("id"))
                  .agg(F.count(F.lit(1)).alias("total_comments")))
    n_votes = (up_down_votes(votes).filter(F.col("user_id").isNotNull())
               .groupBy(F.col("user_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("total_votes")))
    n_badges = (badges.filter(F.col("user_id").isNotNull() & F.col("name").isNotNull())
                .groupBy(F.col("user_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("total_badges")))
    out = base
    for m in (n_posts, n_comments, n_votes, n_badges):
        out = out.join(m, "id", "left")
    return out.select("id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("total_posts", "total_comments", "total_votes",
                                        "total_badges")])


def user_activity(posts: DataFrame, votes: DataFrame, year: str = "2021") -> DataFrame:
    """Per id that posted in ``year`` or cast an up or down vote: posts and votes.

    Anonymous votes form one group with a NULL id; the full outer join compares
    ids null-safely so that group stays one row.
    """
    p = (posts_in_year(posts, year).groupBy(F.col("owner_user_id").alias("id"))
         .agg(F.count(F.lit(1)).alias("total_posts")))
    v = (up_down_votes(votes).groupBy(F.col("user_id").alias("id"))
         .agg(F.count(F.lit(1)).alias("total_votes")))
    j = p.alias("p").join(v.alias("v"), F.col("p.id").eqNullSafe(F.col("v.id")), "full_outer")
    return j.select(F.coalesce("p.id", "v.id").alias("id"),
                    F.coalesce("p.total_posts", F.lit(0)).alias("total_posts"),
                    F.coalesce("v.total_votes", F.lit(0)).alias("total_votes"))


def badges_summary(badges: DataFrame) -> DataFrame:
    """Awards per user and exact badge name."""
    return (badges.filter(F.col("user_id").isNotNull() & F.col("name").isNotNull())
            .groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("num_badges")))


def trending_topics_by_month(posts: DataFrame, min_questions: int = 3,
                             year: str = "2021") -> DataFrame:
    """Per UTC month and single tag of one year's questions: count, total and mean score.

    The month ignores the creation year, as the input is one file year.
    Rows come ordered by month, then count descending, then tag.
    """
    q = tagged_questions(posts_in_year(posts, year)).filter(F.col("creation_date").isNotNull())
    tokens = q.select(utc_month("creation_date").alias("month"),
                      F.explode(tag_tokens("tags")).alias("tag"), "score")
    agg = (tokens.groupBy("month", "tag")
           .agg(F.count(F.lit(1)).alias("question_count"),
                F.sum("score").cast("bigint").alias("total_score"))
           .filter(F.col("question_count") >= min_questions))
    return (agg.withColumn("avg_score", F.col("total_score") / F.col("question_count"))
            .withColumn("month_name", month_name_es("month"))
            .orderBy(F.asc("month"), F.desc("question_count"), F.asc("tag")))


def users_reputation_clean(users: DataFrame) -> DataFrame:
    """Users with positive cleaned reputation: id, the number, display name."""
    return reputable_users(users).select("id", "reputation", "display_name")


# --- publishing into metric tables ---------------------------------------

def merge_metric(lake: Lake, name: str, result: DataFrame, keys: Sequence[str],
                 null_safe: bool = False) -> str:
    """Creates the metric table with a load stamp, or merges ``result`` into it.

    Key names are reconciled with the table first (see
    :func:`qalake.operators.merge.with_target_keys`); only columns both sides
    have are written, and keys absent from ``result`` stay in the table.
    """
    if not lake.exists(GOLD, name):
        return lake.write(result.withColumn(STAMP, F.current_timestamp()), GOLD, name)
    target = lake.read(GOLD, name)
    source = with_target_keys(result, target, keys)
    return lake.write(upsert(target, source, keys, null_safe=null_safe), GOLD, name)


def inputs_signature(lake: Lake, tables: Sequence[str]) -> str:
    """Fingerprint of the curated table versions a metric is computed from."""
    versions = "|".join(f"{t}={lake.current_version(SILVER, t)}" for t in sorted(tables))
    return hashlib.sha1(versions.encode("utf-8")).hexdigest()[:16]


def _metric_marker(lake: Lake, name: str, sig: str) -> str:
    return f"{lake.table_dir(GOLD, name)}/_sources/{sig}"


def merged_from(lake: Lake, name: str, sig: str) -> dict | None:
    """What a merge from these inputs recorded, if the metric table already has it."""
    if not lake.exists(GOLD, name):
        return None
    text = read_text(lake.spark, _metric_marker(lake, name, sig))
    return json.loads(text) if text else None


def record_merged_from(lake: Lake, name: str, sig: str, rows: int, result: str) -> None:
    marker = _metric_marker(lake, name, sig)
    if not path_exists(lake.spark, marker):
        write_text(lake.spark, marker, json.dumps({"rows": int(rows), "result": result}))


def publish_metric(lake: Lake, name: str, result: DataFrame, keys: Sequence[str],
                   inputs: Sequence[str], null_safe: bool = False) -> int:
    """Merges a new metric result into its table; returns the result's rows.

    The result is written once as a staged version, counted from the stored
    files and merged from there, so it is computed once.  A metric is a fixed
    function of its curated inputs: when the table already holds a merge from
    the same input versions, merging again would change nothing, so it is
    skipped and reruns write no new versions.
    """
    sig = inputs_signature(lake, inputs)
    done = merged_from(lake, name, sig)
    if done is not None:
        return int(done["rows"])
    staged = lake.write_version(result, RESULTS, name)
    fresh = lake.spark.read.parquet(staged)
    rows = fresh.count()
    merge_metric(lake, name, fresh, keys, null_safe=null_safe)
    record_merged_from(lake, name, sig, rows, staged)
    return rows


def _publish(lake: Lake, name: str, result: DataFrame, keys: Sequence[str],
             inputs: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Merges a metric into its table and returns the new result without older keys."""
    publish_metric(lake, name, result, keys, inputs, null_safe)
    done = merged_from(lake, name, inputs_signature(lake, inputs))
    return lake.spark.read.schema(result.schema).parquet(done["result"])


# --- jobs: (spark, raw export folder) -> metric table after the merge -----

def post_counts_by_user_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full variant: per owner post counts since 2020, merged on id."""
    posts = load_curated(spark, raw_dir, "posts")
    return _publish(curated_lake(spark, raw_dir), "post_counts_by_user",
                    post_counts_by_user(posts_since_year(posts)), ["id"], ["posts"])


def post_counts_by_user_light_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Light variant: per owner post counts of 2021, merged on id."""
    posts = load_curated(spark, raw_dir, "posts", "light")
    return _publish(curated_lake(spark, raw_dir, "light"), "post_counts_by_user",
                    post_counts_by_user(posts_in_year(posts)), ["id"], ["posts"])


def vote_stats_per_post_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    votes = load_curated(spark, raw_dir, "votes")
    return _publish(curated_lake(spark, raw_dir), "vote_stats_per_post",
                    vote_stats_per_post(votes), ["post_id"], ["votes"])


def top_tag_sets_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    posts = load_curated(spark, raw_dir, "posts")
    return _publish(curated_lake(spark, raw_dir), "top_tags", top_tag_sets(posts), ["tag"],
                    ["posts"])


def top_tags_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    posts = load_curated(spark, raw_dir, "posts", "light")
    return _publish(curated_lake(spark, raw_dir, "light"), "top_tags", top_tags(posts), ["tag"],
                    ["posts"])


def user_engagement_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = {n: load_curated(spark, raw_dir, n)
         for n in ("users", "posts", "comments", "votes", "badges")}
    result = user_engagement(t["users"], t["posts"], t["comments"], t["votes"], t["badges"])
    return _publish(curated_lake(spark, raw_dir), "user_engagement", result, ["id"],
                    ["users", "posts", "comments", "votes", "badges"])


def user_activity_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    posts = load_curated(spark, raw_dir, "posts", "light")
    votes = load_curated(spark, raw_dir, "votes", "light")
    return _publish(curated_lake(spark, raw_dir, "light"), "user_engagement",
                    user_activity(posts, votes), ["id"], ["posts", "votes"], null_safe=True)


def badges_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    badges = load_curated(spark, raw_dir, "badges")
    return _publish(curated_lake(spark, raw_dir), "badges_summary", badges_summary(badges),
                    ["user_id", "name"], ["badges"])


def trending_topics_by_month_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    posts = load_curated(spark, raw_dir, "posts", "light")
    result = trending_topics_by_month(posts)
    out = _publish(curated_lake(spark, raw_dir, "light"), "trending_topics_by_month", result,
                   ["month", "tag"], ["posts"])
    return out.orderBy(F.asc("month"), F.desc("question_count"), F.asc("tag"))


def users_reputation_clean_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return users_reputation_clean(load_curated(spark, raw_dir, "users"))


def gold_refresh_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merges the 2021 per-owner counts into a table of counts since 2020.

    The newer result arrives keyed as ``owner_user_id`` and is matched to the
    table's ``id`` by key resolution; owners only in the older table keep their
    older counts.
    """
    lake = curated_lake(spark, raw_dir).scoped("refresh-merge")
    name = f"post_counts_by_user_{_uid()}"
    full = post_counts_by_user(posts_since_year(load_curated(spark, raw_dir, "posts")))
    lake.write(full.withColumn(STAMP, F.current_timestamp()), GOLD, name)
    light = post_counts_by_user(posts_in_year(load_curated(spark, raw_dir, "posts", "light")))
    merge_metric(lake, name, light.withColumnRenamed("id", "owner_user_id"), ["id"])
    return lake.read(GOLD, name).select("id", "num_questions", "num_answers", "total_posts")


def _uid() -> str:
    import uuid
    return uuid.uuid4().hex[:8]


# --- the same results in SQL (DuckDB), used by the tests ---------------

TAG_TOKENS_SQL = ("list_filter(list_transform(string_split(tags, '<'), "
                  "lambda x: trim(replace(x, '>', ''), ' ')), lambda x: length(x) > 1)")

POST_COUNTS_BY_USER_SQL = CURATED_CTES_SQL + """
SELECT owner_user_id AS id,
       CAST(sum(CASE WHEN post_type_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS num_questions,
       CAST(sum(CASE WHEN post_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS num_answers,
       count(*) AS total_posts
FROM c_posts
WHERE year >= '2020' AND score IS NOT NULL AND owner_user_id IS NOT NULL
GROUP BY owner_user_id
"""

POST_COUNTS_BY_USER_LIGHT_SQL = CURATED_CTES_SQL + """
SELECT owner_user_id AS id,
       CAST(sum(CASE WHEN post_type_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS num_questions,
       CAST(sum(CASE WHEN post_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS num_answers,
       count(*) AS total_posts
FROM l_posts
WHERE year = '2021' AND score IS NOT NULL AND owner_user_id IS NOT NULL
GROUP BY owner_user_id
"""

VOTE_STATS_PER_POST_SQL = CURATED_CTES_SQL + """
SELECT post_id,
       CAST(sum(CASE WHEN vote_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS upvotes,
       CAST(sum(CASE WHEN vote_type_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS downvotes,
       count(*) AS total_votes
FROM c_votes
WHERE post_id IS NOT NULL AND vote_type_id IN (2, 3)
GROUP BY post_id
"""

TOP_TAG_SETS_SQL = CURATED_CTES_SQL + """
SELECT tags AS tag, count(*) AS num_questions
FROM c_posts
WHERE year >= '2020' AND score IS NOT NULL AND owner_user_id IS NOT NULL
  AND post_type_id = 1 AND tags IS NOT NULL AND tags <> ''
GROUP BY tags HAVING count(*) >= 5
ORDER BY num_questions DESC, tag ASC LIMIT 1000
"""

TOP_TAGS_SQL = CURATED_CTES_SQL + f"""
SELECT tag, count(*) AS num_questions
FROM (SELECT unnest({TAG_TOKENS_SQL}) AS tag FROM l_posts
      WHERE year = '2021' AND score IS NOT NULL AND owner_user_id IS NOT NULL
        AND post_type_id = 1 AND tags IS NOT NULL AND tags <> '') t
GROUP BY tag HAVING count(*) >= 5
ORDER BY num_questions DESC, tag ASC LIMIT 1000
"""

USERS_REPUTATION_CLEAN_SQL = CURATED_CTES_SQL + """
SELECT id, reputation, display_name FROM (
  SELECT id, TRY_CAST(regexp_replace(decode(reputation), '[^0-9]', '', 'g') AS BIGINT)
           AS reputation, display_name
  FROM c_users WHERE id IS NOT NULL) u
WHERE reputation > 0
"""

USER_ENGAGEMENT_SQL = CURATED_CTES_SQL + """
, u AS (SELECT id FROM (
  SELECT id, TRY_CAST(regexp_replace(decode(reputation), '[^0-9]', '', 'g') AS BIGINT) AS r
  FROM c_users WHERE id IS NOT NULL) x WHERE r > 0),
p AS (SELECT owner_user_id AS id, count(*) AS n FROM c_posts
      WHERE year >= '2020' AND score IS NOT NULL AND owner_user_id IS NOT NULL GROUP BY 1),
c AS (SELECT user_id AS id, count(*) AS n FROM c_comments
      WHERE post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1),
v AS (SELECT user_id AS id, count(*) AS n FROM c_votes
      WHERE post_id IS NOT NULL AND vote_type_id IN (2, 3) AND user_id IS NOT NULL GROUP BY 1),
b AS (SELECT user_id AS id, count(*) AS n FROM c_badges
      WHERE user_id IS NOT NULL AND name IS NOT NULL GROUP BY 1)
SELECT u.id, coalesce(p.n, 0) AS total_posts, coalesce(c.n, 0) AS total_comments,
       coalesce(v.n, 0) AS total_votes, coalesce(b.n, 0) AS total_badges
FROM u LEFT JOIN p ON u.id = p.id LEFT JOIN c ON u.id = c.id
       LEFT JOIN v ON u.id = v.id LEFT JOIN b ON u.id = b.id
"""

USER_ACTIVITY_SQL = CURATED_CTES_SQL + """
, p AS (SELECT owner_user_id AS id, count(*) AS n FROM l_posts
        WHERE year = '2021' AND score IS NOT NULL AND owner_user_id IS NOT NULL GROUP BY 1),
v AS (SELECT user_id AS id, count(*) AS n FROM l_votes
      WHERE post_id IS NOT NULL AND vote_type_id IN (2, 3) GROUP BY 1)
SELECT coalesce(p.id, v.id) AS id, coalesce(p.n, 0) AS total_posts,
       coalesce(v.n, 0) AS total_votes
FROM p FULL OUTER JOIN v ON p.id IS NOT DISTINCT FROM v.id
"""

BADGES_SUMMARY_SQL = CURATED_CTES_SQL + """
SELECT user_id, name, count(*) AS num_badges FROM c_badges
WHERE user_id IS NOT NULL AND name IS NOT NULL GROUP BY user_id, name
"""

TRENDING_TOPICS_BY_MONTH_SQL = CURATED_CTES_SQL + f"""
SELECT month, tag, question_count, total_score,
       total_score::DOUBLE / question_count AS avg_score,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
        'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month] AS month_name
FROM (
  SELECT month, tag, count(*) AS question_count, CAST(sum(score) AS BIGINT) AS total_score
  FROM (SELECT CAST(month(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
               unnest({TAG_TOKENS_SQL}) AS tag, score
        FROM l_posts
        WHERE year = '2021' AND score IS NOT NULL AND owner_user_id IS NOT NULL
          AND post_type_id = 1 AND tags IS NOT NULL AND tags <> ''
          AND creation_date IS NOT NULL) t
  GROUP BY month, tag HAVING count(*) >= 3) a
ORDER BY month, question_count DESC, tag
"""

GOLD_REFRESH_MERGE_SQL = CURATED_CTES_SQL + """
, f AS (SELECT owner_user_id AS id,
       CAST(sum(CASE WHEN post_type_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS num_questions,
       CAST(sum(CASE WHEN post_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS num_answers,
       count(*) AS total_posts
  FROM c_posts WHERE year >= '2020' AND score IS NOT NULL AND owner_user_id IS NOT NULL
  GROUP BY 1),
l AS (SELECT owner_user_id AS id,
       CAST(sum(CASE WHEN post_type_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS num_questions,
       CAST(sum(CASE WHEN post_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS num_answers,
       count(*) AS total_posts
  FROM l_posts WHERE year = '2021' AND score IS NOT NULL AND owner_user_id IS NOT NULL
  GROUP BY 1)
SELECT * FROM l
UNION ALL
SELECT * FROM f WHERE id NOT IN (SELECT id FROM l)
"""
