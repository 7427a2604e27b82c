"""Analytics over the curated layer: threads, tags, users, votes and history.

Each query is a function of curated DataFrames plus a job of (spark, raw
export folder) that loads the curated tables it needs.  Aggregations run before
joins wherever a key can be hot (the bot account, the most voted post, the
most used tag), so joins see one row per key and partial aggregation absorbs
the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalake.functions.columns import (
    distinct_tag_tokens,
    hours_between,
    iso_weekday,
    utc_date,
    utc_hour,
    utc_month,
    utc_year,
    utc_year_month,
)
from qalake.operators.ranking import exact_median, top_k_per_group, top_k_ranked
from qalake.plans.curated import CURATED_CTES_SQL, load_curated
from qalake.plans.gold import TAG_TOKENS_SQL, up_down_votes

EDIT_TYPES = (4, 5, 6)
BOT_USER = -1
SESSION_GAP_SECONDS = 30 * 60


def _questions(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("post_type_id") == 1)


def _answers(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("post_type_id") == 2)


def _answered_ids(posts: DataFrame) -> DataFrame:
    """Ids that some answer names as its parent, once each."""
    return (_answers(posts).filter(F.col("parent_id").isNotNull())
            .select(F.col("parent_id").alias("id")).distinct())


# --- badges and users ----------------------------------------------------

def badge_awards_by_month_class(badges: DataFrame) -> DataFrame:
    """Awards per UTC month and badge class, tag-based awards and distinct users."""
    return (badges.groupBy(utc_year_month("date").alias("month"), "class")
            .agg(F.count(F.lit(1)).alias("awards"),
                 F.count_if(F.col("tag_based")).alias("tag_awards"),
                 F.count_distinct("user_id").alias("users")))


def days_to_first_badge(users: DataFrame, badges: DataFrame) -> DataFrame:
    """Per user with a badge: first award time, its name, and whole days since sign-up."""
    first = (badges.filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
             .groupBy(F.col("user_id").alias("id"))
             .agg(F.min("date").alias("first_badge"),
                  F.min_by("name", F.struct("date", "id")).alias("first_badge_name")))
    joined = users.select("id", "creation_date").join(first, "id")
    micros = F.unix_micros("first_badge") - F.unix_micros("creation_date")
    return joined.select("id", "first_badge", "first_badge_name",
                         (micros / F.lit(86_400_000_000)).cast("bigint").alias("days"))


# --- votes ---------------------------------------------------------------

def vote_types_by_year(votes: DataFrame) -> DataFrame:
    """Per file year and vote type: votes, distinct known voters, votes on no post."""
    return (votes.groupBy("year", "vote_type_id")
            .agg(F.count(F.lit(1)).alias("votes"),
                 F.count_distinct("user_id").alias("known_voters"),
                 F.count_if(F.col("post_id").isNull()).alias("orphan_post_votes")))


def bounty_totals_per_post(votes: DataFrame) -> DataFrame:
    """Per post with bounties: bounties started (type 8) and closed (type 9), and their amounts."""
    b = votes.filter(F.col("post_id").isNotNull() & F.col("vote_type_id").isin(8, 9))
    return (b.groupBy("post_id")
            .agg(F.count_if(F.col("vote_type_id") == 8).alias("started"),
                 F.count_if(F.col("vote_type_id") == 9).alias("closed"),
                 F.coalesce(F.sum(F.when(F.col("vote_type_id") == 8, F.col("bounty_amount"))),
                            F.lit(0)).cast("bigint").alias("offered"),
                 F.coalesce(F.sum(F.when(F.col("vote_type_id") == 9, F.col("bounty_amount"))),
                            F.lit(0)).cast("bigint").alias("awarded")))


def daily_votes_rolling_7d(votes: DataFrame) -> DataFrame:
    """Per post and UTC day: that day's up and down votes and trailing 7-day totals.

    Votes are first reduced to one row per post and day, so the window sees at
    most one row per day even for the most voted post.
    """
    daily = (up_down_votes(votes).groupBy("post_id", utc_date("creation_date").alias("day"))
             .agg(F.count_if(F.col("vote_type_id") == 2).alias("up"),
                  F.count_if(F.col("vote_type_id") == 3).alias("down")))
    w = (Window.partitionBy("post_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select("post_id", "day", "up", "down",
                        F.sum("up").over(w).cast("bigint").alias("up_7d"),
                        F.sum("down").over(w).cast("bigint").alias("down_7d"))


def post_vote_balance(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per post: up and down votes counted, their balance, and the stored score minus it.

    Votes are counted per post before the join, so the most voted post is one row."""
    counts = (up_down_votes(votes).groupBy(F.col("post_id").alias("id"))
              .agg(F.count_if(F.col("vote_type_id") == 2).alias("upvotes"),
                   F.count_if(F.col("vote_type_id") == 3).alias("downvotes")))
    j = posts.select("id", "score").join(counts, "id", "left")
    up = F.coalesce("upvotes", F.lit(0)).cast("bigint")
    down = F.coalesce("downvotes", F.lit(0)).cast("bigint")
    return j.select("id", "score", up.alias("upvotes"), down.alias("downvotes"),
                    (up - down).alias("vote_balance"),
                    (F.col("score").cast("bigint") - (up - down)).alias("difference"))


# --- posts, threads and tags ---------------------------------------------

def posting_hour_weekday(posts: DataFrame) -> DataFrame:
    """Questions, answers and posts per UTC weekday (1 Monday) and hour."""
    p = posts.filter(F.col("creation_date").isNotNull())
    return (p.groupBy(iso_weekday("creation_date").alias("weekday"),
                      utc_hour("creation_date").alias("hour"))
            .agg(F.count_if(F.col("post_type_id") == 1).alias("questions"),
                 F.count_if(F.col("post_type_id") == 2).alias("answers"),
                 F.count(F.lit(1)).alias("posts")))


def answer_rate_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag: questions, questions with an answer, questions with an accepted answer."""
    q = _questions(posts).select("id", "accepted_answer_id", "tags")
    answered = _answered_ids(posts).withColumn("answered", F.lit(True))
    j = q.join(answered, "id", "left")
    t = j.select(F.explode(distinct_tag_tokens("tags")).alias("tag"),
                 F.col("answered").isNotNull().alias("answered"),
                 F.col("accepted_answer_id").isNotNull().alias("accepted"))
    return (t.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.count_if("answered").alias("answered"),
                 F.count_if("accepted").alias("accepted"))
            .withColumn("answer_rate", F.col("answered") / F.col("questions")))


def time_to_first_answer_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag: answered questions and the exact median hours to the first answer."""
    first = (_answers(posts).filter(F.col("parent_id").isNotNull()
                                    & F.col("creation_date").isNotNull())
             .groupBy(F.col("parent_id").alias("id"))
             .agg(F.min("creation_date").alias("first_answer")))
    q = (_questions(posts).filter(F.col("creation_date").isNotNull())
         .select("id", "creation_date", "tags").join(first, "id"))
    waits = q.select("id", F.explode(distinct_tag_tokens("tags")).alias("tag"),
                     hours_between("first_answer", "creation_date").alias("wait"))
    counts = waits.groupBy("tag").agg(F.count(F.lit(1)).alias("answered_questions"))
    med = exact_median(waits, ["tag"], "wait", "id", out="median_hours")
    return counts.join(med, "tag").select("tag", "answered_questions", "median_hours")


def unanswered_questions_top_views(posts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most viewed open questions without any answer, ranked."""
    cand = (_questions(posts).filter(F.col("closed_date").isNull()
                                     & F.col("view_count").isNotNull())
            .join(_answered_ids(posts), "id", "left_anti"))
    top = top_k_ranked(cand.select("id", "title", "view_count", "creation_date"),
                       [F.desc("view_count"), F.asc("id")], n)
    return top.select("rank", "id", "title", "view_count", "creation_date")


def _answers_with_question_tags(posts: DataFrame) -> DataFrame:
    """Answers joined to their curated question's distinct tag tokens, one row per tag."""
    q = _questions(posts).select(F.col("id").alias("parent_id"),
                                 distinct_tag_tokens("tags").alias("qtags"))
    a = _answers(posts).select("id", "parent_id", "owner_user_id", "score")
    return a.join(q, "parent_id").select("*", F.explode("qtags").alias("tag")).drop("qtags")


def top_answerers_per_tag(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` owners whose answers to questions with that tag score highest."""
    a = _answers_with_question_tags(
        posts.filter(~((F.col("post_type_id") == 2)
                       & (F.col("owner_user_id").isNull() | F.col("score").isNull()))))
    per = (a.groupBy("tag", F.col("owner_user_id").alias("user_id"))
           .agg(F.count(F.lit(1)).alias("answers"),
                F.sum("score").cast("bigint").alias("total_score")))
    ranked = top_k_per_group(per, ["tag"], [F.desc("total_score"), F.desc("answers"),
                                            F.asc("user_id")], k)
    return ranked.select("tag", "rank", "user_id", "answers", "total_score")


def tag_cooccurrence_pairs(posts: DataFrame, min_questions: int = 5) -> DataFrame:
    """Pairs of different tags on one question, counted over questions.

    Pairs are formed inside each question's (small) tag array with higher-order
    functions, never by joining tags to themselves.
    """
    tags = F.array_sort(distinct_tag_tokens("tags"))
    pairs = F.flatten(F.transform(
        tags, lambda x, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                       lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")))))
    p = _questions(posts).select(F.explode(pairs).alias("p"))
    return (p.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("questions"))
            .filter(F.col("questions") >= min_questions))


def tag_growth_2020_2021(posts: DataFrame) -> DataFrame:
    """Per tag: questions created in 2020 and 2021 (UTC) and the relative growth."""
    q = (_questions(posts).filter(F.col("creation_date").isNotNull())
         .select(utc_year("creation_date").alias("y"), distinct_tag_tokens("tags").alias("t"))
         .filter(F.col("y").isin(2020, 2021)))
    t = q.select("y", F.explode("t").alias("tag"))
    agg = t.groupBy("tag").agg(F.count_if(F.col("y") == 2020).alias("q2020"),
                               F.count_if(F.col("y") == 2021).alias("q2021"))
    return agg.withColumn("growth", F.when(F.col("q2020") != 0,
                                           (F.col("q2021") - F.col("q2020")) / F.col("q2020")))


def answer_rank_within_question(posts: DataFrame) -> DataFrame:
    """Answers ranked within their question by score, then age, then id; accepted flag."""
    a = _answers(posts).filter(F.col("parent_id").isNotNull()).select(
        "id", "parent_id", "score", "creation_date")
    acc = posts.select(F.col("id").alias("parent_id"),
                       F.col("accepted_answer_id").alias("acc"))
    w = Window.partitionBy("parent_id").orderBy(F.desc_nulls_last("score"),
                                                F.asc_nulls_last("creation_date"), F.asc("id"))
    j = a.join(acc, "parent_id", "left")
    return j.select("id", "parent_id", "score", F.row_number().over(w).alias("rank"),
                    F.coalesce(F.col("acc") == F.col("id"), F.lit(False)).alias("is_accepted"))


def question_thread_summary(posts: DataFrame, comments: DataFrame, votes: DataFrame
                            ) -> DataFrame:
    """Per question: answers, comments and votes over its thread, acceptance, best answer.

    Comments and votes are counted per post before they meet the thread map,
    so the most commented or voted post contributes a single row to the join.
    """
    q = _questions(posts).select("id", "accepted_answer_id")
    ans = (_answers(posts).select("id", F.col("parent_id").alias("thread"), "score")
           .join(q.select(F.col("id").alias("thread")), "thread", "left_semi"))
    thread_of = q.select("id", F.col("id").alias("thread")).unionByName(ans.select("id", "thread"))
    c = comments.groupBy(F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("c"))
    v = (votes.filter(F.col("vote_type_id").isin(2, 3)).groupBy(F.col("post_id").alias("id"))
         .agg(F.count_if(F.col("vote_type_id") == 2).alias("u"),
              F.count_if(F.col("vote_type_id") == 3).alias("d")))
    per_post = (thread_of.join(c, "id", "left").join(v, "id", "left")
                .groupBy("thread").agg(F.sum("c").alias("comments"), F.sum("u").alias("upvotes"),
                                       F.sum("d").alias("downvotes")))
    a = ans.groupBy("thread").agg(F.count(F.lit(1)).alias("answers"),
                                  F.max("score").alias("max_answer_score"))
    out = (q.join(per_post, q.id == per_post.thread, "left").drop("thread")
           .join(a, q.id == a.thread, "left"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select(q.id, z("answers"), z("comments"), z("upvotes"), z("downvotes"),
                      F.col("accepted_answer_id").isNotNull().alias("accepted"),
                      "max_answer_score")


def stored_counter_drift(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Questions whose stored answer or comment counter differs from the counted one."""
    ac = (_answers(posts).filter(F.col("parent_id").isNotNull())
          .groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("counted_answers")))
    cc = comments.groupBy(F.col("post_id").alias("id")).agg(
        F.count(F.lit(1)).alias("counted_comments"))
    q = (_questions(posts).select("id", "answer_count", "comment_count")
         .join(ac, "id", "left").join(cc, "id", "left")
         .withColumn("counted_answers", F.coalesce("counted_answers", F.lit(0)))
         .withColumn("counted_comments", F.coalesce("counted_comments", F.lit(0))))
    drift = ((F.coalesce("answer_count", F.lit(0)) != F.col("counted_answers"))
             | (F.col("comment_count") != F.col("counted_comments")))
    return q.filter(drift).select("id", "answer_count", "counted_answers", "comment_count",
                                  "counted_comments")


# --- users over time -----------------------------------------------------

def monthly_active_users(posts: DataFrame, comments: DataFrame, votes: DataFrame
                         ) -> DataFrame:
    """Distinct users per UTC month over posts, comments and votes, and per source.

    Events are reduced to one row per (month, user) with a flag per source, so
    every count is a plain count and no distinct aggregate is expanded.
    """
    def events(df, user, flag):
        return (df.filter(F.col(user).isNotNull() & F.col("creation_date").isNotNull())
                .select(utc_year_month("creation_date").alias("month"),
                        F.col(user).alias("user_id"), F.lit(flag).alias("src")))
    e = (events(posts, "owner_user_id", 1).unionByName(events(comments, "user_id", 2))
         .unionByName(events(votes, "user_id", 4)))
    per_user = e.groupBy("month", "user_id").agg(F.bit_or("src").alias("src"))
    def has(bit: int):
        return F.count_if(F.col("src").bitwiseAND(F.lit(bit)) != 0)
    return per_user.groupBy("month").agg(F.count(F.lit(1)).alias("active_users"),
                                         has(1).alias("posters"), has(2).alias("commenters"),
                                         has(4).alias("voters"))


def user_cohort_retention(posts: DataFrame, horizon: int = 12) -> DataFrame:
    """Users by month of first post; share posting again k = 0..12 months later.

    Posts shrink to distinct (user, month) first, so the per-user window holds
    at most one row per active month whatever a user's volume.
    """
    p = posts.filter(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
    um = p.select(F.col("owner_user_id").alias("u"),
                  (utc_year("creation_date") * 12 + utc_month("creation_date") - 1).alias("m")
                  ).distinct()
    um = um.withColumn("c", F.min("m").over(Window.partitionBy("u")))
    active = (um.withColumn("k", F.col("m") - F.col("c"))
              .filter(F.col("k") <= horizon)
              .groupBy("c", "k").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = (um.filter(F.col("m") == F.col("c")).groupBy("c")
             .agg(F.count(F.lit(1)).alias("cohort_users")))
    grid = sizes.select("c", "cohort_users",
                        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("k"))
    out = grid.join(active, ["c", "k"], "left")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"),
                             (F.pmod(F.col("c"), F.lit(12)) + 1).cast("int"))
    act = F.coalesce("active_users", F.lit(0))
    return out.select(cohort.alias("cohort"), F.col("k").cast("int").alias("k"),
                      "cohort_users", act.alias("active_users"),
                      (act / F.col("cohort_users")).alias("retention"))


def user_activity_sessions(posts: DataFrame, comments: DataFrame,
                           gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, activity split into sessions at quiet gaps longer than ``gap_seconds``.

    Two passes keep a very active account from landing in one task: sessions
    are first built within (user, UTC day), then the day pieces of each user
    are stitched where the quiet between them is not longer than the gap.
    """
    gap = gap_seconds * 1_000_000
    ev = (posts.filter(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
          .select(F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("ts"),
                  F.lit(1).alias("p"), F.lit(0).alias("c"))
          .unionByName(comments.filter(F.col("user_id").isNotNull()
                                       & F.col("creation_date").isNotNull())
                       .select("user_id", F.col("creation_date").alias("ts"),
                               F.lit(0).alias("p"), F.lit(1).alias("c")))
          .withColumn("t", F.unix_micros("ts"))
          .withColumn("day", F.floor(F.col("t") / F.lit(86_400_000_000))))

    def split(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(start, end)
        new = F.coalesce(F.col(start) - F.lag(end).over(w) > gap, F.lit(True))
        return df.withColumn("sid", F.sum(new.cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))

    pieces = (split(ev.withColumn("t2", F.col("t")), ["user_id", "day"], "t", "t2")
              .groupBy("user_id", "day", "sid")
              .agg(F.min("t").alias("s"), F.max("t").alias("e"),
                   F.sum("p").alias("p"), F.sum("c").alias("c")))
    sessions = (split(pieces, ["user_id"], "s", "e").groupBy("user_id", "sid")
                .agg(F.min("s").alias("s"), F.max("e").alias("e"),
                     F.sum("p").alias("posts"), F.sum("c").alias("comments")))
    return sessions.select("user_id", F.timestamp_micros("s").alias("session_start"),
                           F.timestamp_micros("e").alias("session_end"),
                           F.col("posts").cast("bigint").alias("posts"),
                           F.col("comments").cast("bigint").alias("comments"))


# --- post history --------------------------------------------------------

def post_revision_summary(history: DataFrame) -> DataFrame:
    """Per post: history events, edits, distinct editors, edits by the bot account, last edit."""
    edit = F.col("post_history_type_id").isin(*EDIT_TYPES)
    return (history.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(edit).alias("edits"),
                 F.count_distinct(F.when(edit, F.col("user_id"))).alias("editors"),
                 F.count_if(edit & (F.col("user_id") == BOT_USER)).alias("bot_edits"),
                 F.max(F.when(edit, F.col("creation_date"))).alias("last_edit")))


def top_editors_by_year(history: DataFrame, k: int = 20) -> DataFrame:
    """Per UTC year, the ``k`` users with the most edits (ties: more posts, lower id)."""
    e = history.filter(F.col("post_history_type_id").isin(*EDIT_TYPES)
                       & F.col("user_id").isNotNull())
    per = (e.groupBy(utc_year("creation_date").alias("year"), "user_id")
           .agg(F.count(F.lit(1)).alias("edits"), F.count_distinct("post_id").alias("posts")))
    ranked = top_k_per_group(per, ["year"], [F.desc("edits"), F.desc("posts"),
                                             F.asc("user_id")], k)
    return ranked.select(F.col("year").cast("int").alias("year"), F.col("rank").cast("int"),
                         "user_id", "edits", "posts")


# --- post links ----------------------------------------------------------

def duplicate_link_targets(links: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` posts most often named as the original of a duplicate, ranked."""
    d = (links.filter(F.col("link_type_id") == 3).groupBy("related_post_id")
         .agg(F.count_distinct("post_id").alias("duplicates")))
    top = top_k_ranked(d, [F.desc("duplicates"), F.asc("related_post_id")], n)
    return top.select(F.col("rank").cast("int"), "related_post_id", "duplicates")


# --- jobs ----------------------------------------------------------------

def _c(spark: SparkSession, raw_dir: str, *tables: str) -> list[DataFrame]:
    return [load_curated(spark, raw_dir, t) for t in tables]


def badge_awards_by_month_class_job(spark, raw_dir):
    return badge_awards_by_month_class(*_c(spark, raw_dir, "badges"))


def days_to_first_badge_job(spark, raw_dir):
    return days_to_first_badge(*_c(spark, raw_dir, "users", "badges"))


def vote_types_by_year_job(spark, raw_dir):
    return vote_types_by_year(*_c(spark, raw_dir, "votes"))


def bounty_totals_per_post_job(spark, raw_dir):
    return bounty_totals_per_post(*_c(spark, raw_dir, "votes"))


def daily_votes_rolling_7d_job(spark, raw_dir):
    return daily_votes_rolling_7d(*_c(spark, raw_dir, "votes"))


def post_vote_balance_job(spark, raw_dir):
    return post_vote_balance(*_c(spark, raw_dir, "posts", "votes"))


def posting_hour_weekday_job(spark, raw_dir):
    return posting_hour_weekday(*_c(spark, raw_dir, "posts"))


def answer_rate_by_tag_job(spark, raw_dir):
    return answer_rate_by_tag(*_c(spark, raw_dir, "posts"))


def time_to_first_answer_by_tag_job(spark, raw_dir):
    return time_to_first_answer_by_tag(*_c(spark, raw_dir, "posts"))


def unanswered_questions_top_views_job(spark, raw_dir):
    return unanswered_questions_top_views(*_c(spark, raw_dir, "posts"))


def top_answerers_per_tag_job(spark, raw_dir):
    return top_answerers_per_tag(*_c(spark, raw_dir, "posts"))


def tag_cooccurrence_pairs_job(spark, raw_dir):
    return tag_cooccurrence_pairs(*_c(spark, raw_dir, "posts"))


def tag_growth_2020_2021_job(spark, raw_dir):
    return tag_growth_2020_2021(*_c(spark, raw_dir, "posts"))


def answer_rank_within_question_job(spark, raw_dir):
    return answer_rank_within_question(*_c(spark, raw_dir, "posts"))


def question_thread_summary_job(spark, raw_dir):
    return question_thread_summary(*_c(spark, raw_dir, "posts", "comments", "votes"))


def stored_counter_drift_job(spark, raw_dir):
    return stored_counter_drift(*_c(spark, raw_dir, "posts", "comments"))


def monthly_active_users_job(spark, raw_dir):
    return monthly_active_users(*_c(spark, raw_dir, "posts", "comments", "votes"))


def user_cohort_retention_job(spark, raw_dir):
    return user_cohort_retention(*_c(spark, raw_dir, "posts"))


def user_activity_sessions_job(spark, raw_dir):
    return user_activity_sessions(*_c(spark, raw_dir, "posts", "comments"))


def post_revision_summary_job(spark, raw_dir):
    return post_revision_summary(*_c(spark, raw_dir, "posthistory"))


def top_editors_by_year_job(spark, raw_dir):
    return top_editors_by_year(*_c(spark, raw_dir, "posthistory"))


def duplicate_link_targets_job(spark, raw_dir):
    return duplicate_link_targets(*_c(spark, raw_dir, "postlinks"))


# --- the same results in SQL (DuckDB), used by the tests ---------------

_YM = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m')"
_DTOK = f"list_distinct({TAG_TOKENS_SQL})"

BADGE_AWARDS_BY_MONTH_CLASS_SQL = CURATED_CTES_SQL + f"""
SELECT {_YM.format(c='date')} AS month, class, count(*) AS awards,
       CAST(sum(CASE WHEN tag_based THEN 1 ELSE 0 END) AS BIGINT) AS tag_awards,
       count(DISTINCT user_id) AS users
FROM c_badges GROUP BY 1, 2
"""

DAYS_TO_FIRST_BADGE_SQL = CURATED_CTES_SQL + """
, f AS (SELECT user_id AS id, date AS first_badge, name AS n FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date, id) AS r
          FROM c_badges WHERE user_id IS NOT NULL AND date IS NOT NULL) b WHERE r = 1)
SELECT u.id, f.first_badge, f.n AS first_badge_name,
       CAST(trunc((epoch_us(f.first_badge) - epoch_us(u.creation_date)) / 86400000000.0)
            AS BIGINT) AS days
FROM c_users u JOIN f ON u.id = f.id
"""

VOTE_TYPES_BY_YEAR_SQL = CURATED_CTES_SQL + """
SELECT year, vote_type_id, count(*) AS votes, count(DISTINCT user_id) AS known_voters,
       CAST(sum(CASE WHEN post_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orphan_post_votes
FROM c_votes GROUP BY 1, 2
"""

BOUNTY_TOTALS_PER_POST_SQL = CURATED_CTES_SQL + """
SELECT post_id,
       CAST(sum(CASE WHEN vote_type_id = 8 THEN 1 ELSE 0 END) AS BIGINT) AS started,
       CAST(sum(CASE WHEN vote_type_id = 9 THEN 1 ELSE 0 END) AS BIGINT) AS closed,
       CAST(coalesce(sum(CASE WHEN vote_type_id = 8 THEN bounty_amount END), 0) AS BIGINT)
         AS offered,
       CAST(coalesce(sum(CASE WHEN vote_type_id = 9 THEN bounty_amount END), 0) AS BIGINT)
         AS awarded
FROM c_votes WHERE post_id IS NOT NULL AND vote_type_id IN (8, 9) GROUP BY 1
"""

DAILY_VOTES_ROLLING_7D_SQL = CURATED_CTES_SQL + """
, d AS (SELECT post_id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day,
               CAST(sum(CASE WHEN vote_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS up,
               CAST(sum(CASE WHEN vote_type_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS down
        FROM c_votes WHERE post_id IS NOT NULL AND vote_type_id IN (2, 3) GROUP BY 1, 2)
SELECT a.post_id, a.day, a.up, a.down,
       CAST(sum(b.up) AS BIGINT) AS up_7d, CAST(sum(b.down) AS BIGINT) AS down_7d
FROM d a JOIN d b ON a.post_id = b.post_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2, 3, 4
"""

POST_VOTE_BALANCE_SQL = CURATED_CTES_SQL + """
, v AS (SELECT post_id AS id,
               CAST(sum(CASE WHEN vote_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS up,
               CAST(sum(CASE WHEN vote_type_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS down
        FROM c_votes WHERE post_id IS NOT NULL AND vote_type_id IN (2, 3) GROUP BY 1)
SELECT p.id, p.score, coalesce(v.up, 0) AS upvotes, coalesce(v.down, 0) AS downvotes,
       coalesce(v.up, 0) - coalesce(v.down, 0) AS vote_balance,
       CAST(p.score AS BIGINT) - (coalesce(v.up, 0) - coalesce(v.down, 0)) AS difference
FROM c_posts p LEFT JOIN v ON p.id = v.id
"""

POSTING_HOUR_WEEKDAY_SQL = CURATED_CTES_SQL + """
SELECT CAST(isodow(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(sum(CASE WHEN post_type_id = 1 THEN 1 ELSE 0 END) AS BIGINT) AS questions,
       CAST(sum(CASE WHEN post_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS answers,
       count(*) AS posts
FROM c_posts WHERE creation_date IS NOT NULL GROUP BY 1, 2
"""

ANSWER_RATE_BY_TAG_SQL = CURATED_CTES_SQL + f"""
, a AS (SELECT DISTINCT parent_id AS id FROM c_posts
        WHERE post_type_id = 2 AND parent_id IS NOT NULL),
t AS (SELECT unnest({_DTOK}) AS tag, a.id IS NOT NULL AS answered,
             q.accepted_answer_id IS NOT NULL AS accepted
      FROM c_posts q LEFT JOIN a ON q.id = a.id WHERE q.post_type_id = 1)
SELECT tag, count(*) AS questions,
       CAST(sum(CASE WHEN answered THEN 1 ELSE 0 END) AS BIGINT) AS answered,
       CAST(sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       sum(CASE WHEN answered THEN 1 ELSE 0 END)::DOUBLE / count(*) AS answer_rate
FROM t GROUP BY tag
"""

TIME_TO_FIRST_ANSWER_BY_TAG_SQL = CURATED_CTES_SQL + f"""
, f AS (SELECT parent_id AS id, min(creation_date) AS fa FROM c_posts
        WHERE post_type_id = 2 AND parent_id IS NOT NULL AND creation_date IS NOT NULL
        GROUP BY 1),
w AS (SELECT q.id, unnest({_DTOK}) AS tag,
             CAST(epoch_us(f.fa) - epoch_us(q.creation_date) AS DOUBLE) / 3600000000.0 AS wait
      FROM c_posts q JOIN f ON q.id = f.id
      WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL),
n AS (SELECT tag, wait, row_number() OVER (PARTITION BY tag ORDER BY wait, id) AS a,
             count(*) OVER (PARTITION BY tag) AS c FROM w)
SELECT tag, max(c) AS answered_questions,
       avg(CASE WHEN a IN ((c + 1) // 2, (c + 2) // 2) THEN wait END) AS median_hours
FROM n GROUP BY tag
"""

UNANSWERED_QUESTIONS_TOP_VIEWS_SQL = CURATED_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, id) AS INTEGER) AS rank,
       id, title, view_count, creation_date
FROM c_posts q
WHERE post_type_id = 1 AND closed_date IS NULL AND view_count IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c_posts a WHERE a.post_type_id = 2 AND a.parent_id = q.id)
ORDER BY view_count DESC, id LIMIT 100
"""

TOP_ANSWERERS_PER_TAG_SQL = CURATED_CTES_SQL + f"""
, a AS (SELECT unnest({_DTOK.replace('tags', 'q.tags')}) AS tag, a.owner_user_id AS user_id,
               a.score
        FROM c_posts a JOIN c_posts q ON a.parent_id = q.id AND q.post_type_id = 1
        WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL AND a.score IS NOT NULL),
g AS (SELECT tag, user_id, count(*) AS answers, CAST(sum(score) AS BIGINT) AS total_score
      FROM a GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, answers DESC,
                                   user_id) AS rank FROM g)
SELECT tag, CAST(rank AS INTEGER) AS rank, user_id, answers, total_score FROM r WHERE rank <= 10
"""

TAG_COOCCURRENCE_PAIRS_SQL = CURATED_CTES_SQL + f"""
, t AS (SELECT id, unnest({_DTOK}) AS tag FROM c_posts WHERE post_type_id = 1)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 5
"""

TAG_GROWTH_2020_2021_SQL = CURATED_CTES_SQL + f"""
, t AS (SELECT year(creation_date AT TIME ZONE 'UTC') AS y, unnest({_DTOK}) AS tag
        FROM c_posts WHERE post_type_id = 1 AND creation_date IS NOT NULL)
SELECT tag, CAST(sum(CASE WHEN y = 2020 THEN 1 ELSE 0 END) AS BIGINT) AS q2020,
       CAST(sum(CASE WHEN y = 2021 THEN 1 ELSE 0 END) AS BIGINT) AS q2021,
       CASE WHEN sum(CASE WHEN y = 2020 THEN 1 ELSE 0 END) = 0 THEN NULL
            ELSE (sum(CASE WHEN y = 2021 THEN 1 ELSE 0 END)
                  - sum(CASE WHEN y = 2020 THEN 1 ELSE 0 END))::DOUBLE
                 / sum(CASE WHEN y = 2020 THEN 1 ELSE 0 END) END AS growth
FROM t WHERE y IN (2020, 2021) GROUP BY tag
"""

ANSWER_RANK_WITHIN_QUESTION_SQL = CURATED_CTES_SQL + """
SELECT a.id, a.parent_id, a.score,
       CAST(row_number() OVER (PARTITION BY a.parent_id ORDER BY a.score DESC NULLS LAST,
            a.creation_date ASC NULLS LAST, a.id) AS INTEGER) AS rank,
       coalesce(p.accepted_answer_id = a.id, false) AS is_accepted
FROM c_posts a LEFT JOIN c_posts p ON p.id = a.parent_id
WHERE a.post_type_id = 2 AND a.parent_id IS NOT NULL
"""

QUESTION_THREAD_SUMMARY_SQL = CURATED_CTES_SQL + """
, q AS (SELECT id, accepted_answer_id FROM c_posts WHERE post_type_id = 1),
a AS (SELECT p.id, p.parent_id AS thread, p.score FROM c_posts p JOIN q ON p.parent_id = q.id
      WHERE p.post_type_id = 2),
tp AS (SELECT id, id AS thread FROM q UNION ALL SELECT id, thread FROM a),
c AS (SELECT tp.thread, count(*) AS n FROM c_comments c JOIN tp ON c.post_id = tp.id GROUP BY 1),
v AS (SELECT tp.thread, CAST(sum(CASE WHEN vote_type_id = 2 THEN 1 ELSE 0 END) AS BIGINT) AS u,
             CAST(sum(CASE WHEN vote_type_id = 3 THEN 1 ELSE 0 END) AS BIGINT) AS d
      FROM c_votes v JOIN tp ON v.post_id = tp.id WHERE vote_type_id IN (2, 3) GROUP BY 1),
ag AS (SELECT thread, count(*) AS n, max(score) AS m FROM a GROUP BY 1)
SELECT q.id, coalesce(ag.n, 0) AS answers, coalesce(c.n, 0) AS comments,
       coalesce(v.u, 0) AS upvotes, coalesce(v.d, 0) AS downvotes,
       q.accepted_answer_id IS NOT NULL AS accepted, ag.m AS max_answer_score
FROM q LEFT JOIN ag ON ag.thread = q.id LEFT JOIN c ON c.thread = q.id
       LEFT JOIN v ON v.thread = q.id
"""

STORED_COUNTER_DRIFT_SQL = CURATED_CTES_SQL + """
, ac AS (SELECT parent_id AS id, count(*) AS n FROM c_posts
         WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY 1),
cc AS (SELECT post_id AS id, count(*) AS n FROM c_comments GROUP BY 1)
SELECT q.id, q.answer_count, coalesce(ac.n, 0) AS counted_answers, q.comment_count,
       coalesce(cc.n, 0) AS counted_comments
FROM c_posts q LEFT JOIN ac ON q.id = ac.id LEFT JOIN cc ON q.id = cc.id
WHERE q.post_type_id = 1
  AND (coalesce(q.answer_count, 0) <> coalesce(ac.n, 0)
       OR q.comment_count <> coalesce(cc.n, 0))
"""

MONTHLY_ACTIVE_USERS_SQL = CURATED_CTES_SQL + f"""
, e AS (SELECT {_YM.format(c='creation_date')} AS month, owner_user_id AS u, 'p' AS s
        FROM c_posts WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
        UNION ALL
        SELECT {_YM.format(c='creation_date')}, user_id, 'c' FROM c_comments
        WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
        UNION ALL
        SELECT {_YM.format(c='creation_date')}, user_id, 'v' FROM c_votes
        WHERE user_id IS NOT NULL AND creation_date IS NOT NULL)
SELECT month, count(DISTINCT u) AS active_users,
       count(DISTINCT CASE WHEN s = 'p' THEN u END) AS posters,
       count(DISTINCT CASE WHEN s = 'c' THEN u END) AS commenters,
       count(DISTINCT CASE WHEN s = 'v' THEN u END) AS voters
FROM e GROUP BY month
"""

USER_COHORT_RETENTION_SQL = CURATED_CTES_SQL + """
, um AS (SELECT DISTINCT owner_user_id AS u,
                year(creation_date AT TIME ZONE 'UTC') * 12
                + month(creation_date AT TIME ZONE 'UTC') - 1 AS m
         FROM c_posts WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL),
f AS (SELECT u, min(m) AS c FROM um GROUP BY u),
sz AS (SELECT c, count(*) AS n FROM f GROUP BY c),
act AS (SELECT f.c, um.m - f.c AS k, count(*) AS n FROM um JOIN f USING (u)
        WHERE um.m - f.c <= 12 GROUP BY 1, 2),
ks AS (SELECT unnest(range(0, 13)) AS k)
SELECT printf('%04d-%02d', CAST(floor(sz.c / 12) AS INTEGER), CAST(sz.c % 12 + 1 AS INTEGER))
         AS cohort,
       CAST(ks.k AS INTEGER) AS k, sz.n AS cohort_users, coalesce(act.n, 0) AS active_users,
       coalesce(act.n, 0)::DOUBLE / sz.n AS retention
FROM sz CROSS JOIN ks LEFT JOIN act ON act.c = sz.c AND act.k = ks.k
"""

USER_ACTIVITY_SESSIONS_SQL = CURATED_CTES_SQL + """
, e AS (SELECT owner_user_id AS u, creation_date AS ts, 1 AS p, 0 AS c FROM c_posts
        WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
        UNION ALL
        SELECT user_id, creation_date, 0, 1 FROM c_comments
        WHERE user_id IS NOT NULL AND creation_date IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY u ORDER BY ts))
                          <= 1800000000 THEN 0 ELSE 1 END AS nw FROM e),
s AS (SELECT *, sum(nw) OVER (PARTITION BY u ORDER BY ts, nw DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT u AS user_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(sum(p) AS BIGINT) AS posts, CAST(sum(c) AS BIGINT) AS comments
FROM s GROUP BY u, sid
"""

POST_REVISION_SUMMARY_SQL = CURATED_CTES_SQL + """
SELECT post_id, count(*) AS events,
       CAST(sum(CASE WHEN post_history_type_id IN (4, 5, 6) THEN 1 ELSE 0 END) AS BIGINT) AS edits,
       count(DISTINCT CASE WHEN post_history_type_id IN (4, 5, 6) THEN user_id END) AS editors,
       CAST(sum(CASE WHEN post_history_type_id IN (4, 5, 6) AND user_id = -1 THEN 1 ELSE 0 END)
            AS BIGINT) AS bot_edits,
       max(CASE WHEN post_history_type_id IN (4, 5, 6) THEN creation_date END) AS last_edit
FROM c_posthistory GROUP BY post_id
"""

TOP_EDITORS_BY_YEAR_SQL = CURATED_CTES_SQL + """
, g AS (SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year, user_id,
               count(*) AS edits, count(DISTINCT post_id) AS posts
        FROM c_posthistory WHERE post_history_type_id IN (4, 5, 6) AND user_id IS NOT NULL
        GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY edits DESC, posts DESC, user_id)
                AS rank FROM g)
SELECT year, CAST(rank AS INTEGER) AS rank, user_id, edits, posts FROM r WHERE rank <= 20
"""

DUPLICATE_LINK_TARGETS_SQL = CURATED_CTES_SQL + """
, d AS (SELECT related_post_id, count(DISTINCT post_id) AS duplicates FROM c_postlinks
        WHERE link_type_id = 3 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY duplicates DESC, related_post_id) AS INTEGER) AS rank,
       related_post_id, duplicates
FROM d ORDER BY duplicates DESC, related_post_id LIMIT 100
"""
