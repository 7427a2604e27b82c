"""Whole question threads as nested documents, for a search index or an archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import distinct_tag_tokens
from qalake.plans.curated import CURATED_CTES_SQL, load_curated
from qalake.plans.gold import TAG_TOKENS_SQL

COMMENTS = "array<struct<id:bigint,text:string>>"
ANSWERS = f"array<struct<id:bigint,score:int,body:string,accepted:boolean,comments:{COMMENTS}>>"


def in_order(order: Column, item: Column) -> Column:
    """All items of a group, sorted by a struct of unique values."""
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("order"), item.alias("item"))))
    return F.transform(pairs, lambda p: p.item)


def thread_documents(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per question with its comments, its answers and their comments.

    Answers go by score, then age, then id, comments by age; lists without members are empty.
    Comments meet their posts as one row per post, so a much commented post skews no join.
    """
    per_post = comments.groupBy(F.col("post_id").alias("on")).agg(in_order(
        F.struct("creation_date", "id"), F.struct("id", "text")).alias("comments"))
    questions = posts.filter("post_type_id = 1")
    answers = (posts.filter("post_type_id = 2 AND parent_id IS NOT NULL")
               .join(questions.select(F.col("id").alias("parent_id"),
                                      F.col("accepted_answer_id").alias("chosen")), "parent_id")
               .join(per_post, F.col("id") == F.col("on"), "left"))
    # NULL scores and dates go last.
    rank = F.struct(F.col("score").isNull().alias("no_score"), (-F.col("score").cast("long")).alias("score"),
                    F.col("creation_date").isNull().alias("no_date"), "creation_date", "id")
    answer = F.struct("id", "score", "body",
                      F.coalesce(F.col("chosen") == F.col("id"), F.lit(False)).alias("accepted"),
                      F.coalesce("comments", F.array().cast(COMMENTS)).alias("comments"))
    per_question = answers.groupBy(F.col("parent_id").alias("of")).agg(
        in_order(rank, answer).alias("answers"))
    return (questions.join(per_post, F.col("id") == F.col("on"), "left")
            .join(per_question, F.col("id") == F.col("of"), "left")
            .select("id", "title", "body",
                    F.coalesce(distinct_tag_tokens("tags"), F.array().cast("array<string>")).alias("tags"),
                    F.coalesce("comments", F.array().cast(COMMENTS)).alias("comments"),
                    F.coalesce("answers", F.array().cast(ANSWERS)).alias("answers")))


def thread_documents_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The threads of all curated questions."""
    return thread_documents(load_curated(spark, raw_dir, "posts"),
                            load_curated(spark, raw_dir, "comments"))


# --- the same result in SQL (DuckDB), used by the tests ---------------

THREAD_DOCUMENTS_SQL = CURATED_CTES_SQL + f"""
, c AS (SELECT post_id, list(struct_pack(id := id, text := text) ORDER BY creation_date, id) AS l
        FROM c_comments GROUP BY post_id),
q AS (SELECT * FROM c_posts WHERE post_type_id = 1),
a AS (SELECT p.parent_id, list(struct_pack(id := p.id, score := p.score, body := p.body,
               accepted := coalesce(q.accepted_answer_id = p.id, false), comments := coalesce(c.l, []))
             ORDER BY p.score DESC NULLS LAST, p.creation_date NULLS LAST, p.id) AS l
      FROM c_posts p JOIN q ON q.id = p.parent_id LEFT JOIN c ON c.post_id = p.id
      WHERE p.post_type_id = 2 GROUP BY p.parent_id),
t AS (SELECT id, coalesce({TAG_TOKENS_SQL}, []) AS tokens FROM q)
SELECT q.id, q.title, q.body,
       list_filter(t.tokens, lambda x, i: list_position(t.tokens, x) = i) AS tags,
       coalesce(c.l, []) AS comments, coalesce(a.l, []) AS answers
FROM q JOIN t ON t.id = q.id LEFT JOIN c ON c.post_id = q.id LEFT JOIN a ON a.parent_id = q.id
"""
