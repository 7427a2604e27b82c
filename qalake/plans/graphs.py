"""Graph views of the curated layer: link clusters, thread roots, answer and tag graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import distinct_tag_tokens
from qalake.operators.graph import (
    connected_components,
    pagerank,
    resolve_roots,
    weighted_label_propagation,
)
from qalake.plans.curated import CURATED_CTES_SQL, load_curated

DUPLICATE_LINK = 3


def duplicate_question_clusters(links: DataFrame) -> DataFrame:
    """Posts joined by duplicate links, grouped into clusters named by their smallest id.

    Cluster sizes are counted per cluster and joined back; a huge cluster is
    one skewed join key, which adaptive execution splits.
    """
    d = links.filter(F.col("link_type_id") == DUPLICATE_LINK)
    comp = connected_components(d.select(F.col("post_id").alias("src"),
                                         F.col("related_post_id").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("post_id"), F.col("component").alias("cluster_id"), "cluster_size")


def linked_post_components(links: DataFrame) -> DataFrame:
    """Connected components over links of every type, with duplicate links per component."""
    comp = connected_components(links.select(F.col("post_id").alias("src"),
                                             F.col("related_post_id").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    dups = (links.filter(F.col("link_type_id") == DUPLICATE_LINK)
            .join(comp.select(F.col("id").alias("post_id"), "component"), "post_id")
            .groupBy("component").agg(F.count(F.lit(1)).alias("duplicate_links")))
    return (comp.join(sizes, "component").join(dups, "component", "left")
            .select(F.col("id").alias("post_id"), F.col("component").alias("component_id"),
                    "component_size",
                    F.coalesce("duplicate_links", F.lit(0)).alias("duplicate_links")))


def answer_graph(posts: DataFrame) -> DataFrame:
    """Edges asker -> answerer, weighted by the number of such answers; self-answers dropped."""
    q = posts.filter((F.col("post_type_id") == 1) & F.col("owner_user_id").isNotNull()).select(
        F.col("id").alias("parent_id"), F.col("owner_user_id").alias("src"))
    a = posts.filter((F.col("post_type_id") == 2) & F.col("owner_user_id").isNotNull()).select(
        "parent_id", F.col("owner_user_id").alias("dst"))
    return (a.join(q, "parent_id").filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def answerer_pagerank(posts: DataFrame) -> DataFrame:
    """PageRank of users over the asker-to-answerer graph."""
    pr = pagerank(answer_graph(posts))
    return pr.select(F.col("id").alias("user_id"), "score")


def thread_root_resolution(posts: DataFrame) -> DataFrame:
    """Root post and number of parent links followed, for every curated post."""
    ids = posts.select("id")
    parents = (posts.select("id", "parent_id").alias("p")
               .join(ids.alias("q"), F.col("p.parent_id") == F.col("q.id"), "left")
               .select(F.col("p.id").alias("id"), F.col("q.id").alias("parent")))
    return resolve_roots(parents).select("id", "root_id", F.col("depth").cast("int"))


def tag_graph(posts: DataFrame, min_questions: int = 2) -> DataFrame:
    """Tag co-occurrence edges with at least ``min_questions`` shared questions.

    The weight is the cosine association: shared questions divided by the
    geometric mean of each tag's questions, so that very common tags do not
    pull every other tag towards them.
    """
    tags = F.array_sort(distinct_tag_tokens("tags"))
    q = posts.filter(F.col("post_type_id") == 1).select(tags.alias("t"))
    pairs = F.flatten(F.transform(
        F.col("t"), lambda x, i: F.transform(
            F.slice(F.col("t"), i + 2, F.greatest(F.size("t"), F.lit(1))),
            lambda y: F.struct(x.alias("src"), y.alias("dst")))))
    shared = (q.select(F.explode(pairs).alias("p"))
              .groupBy(F.col("p.src").alias("src"), F.col("p.dst").alias("dst"))
              .agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= min_questions))
    per_tag = q.select(F.explode("t").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("q"))
    a = per_tag.select(F.col("tag").alias("src"), F.col("q").alias("qa"))
    b = per_tag.select(F.col("tag").alias("dst"), F.col("q").alias("qb"))
    return (shared.join(a, "src").join(b, "dst")
            .select("src", "dst", (F.col("n") / F.sqrt(F.col("qa") * F.col("qb")))
                    .alias("weight")))


def tag_communities(posts: DataFrame, min_questions: int = 2, rounds: int = 10) -> DataFrame:
    """Tags partitioned into communities by weighted label propagation.

    Tags that co-occur on at least ``min_questions`` questions are linked; a
    community is named by its label tag.  Returns tag, community, size, and
    the tag's question count.
    """
    labels = weighted_label_propagation(tag_graph(posts, min_questions), rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    counts = (posts.filter(F.col("post_type_id") == 1)
              .select(F.explode(distinct_tag_tokens("tags")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("questions")))
    return (labels.join(sizes, "label").join(counts, "id", "left")
            .select(F.col("id").alias("tag"), F.col("label").alias("community"),
                    "community_size", "questions"))


# --- jobs ----------------------------------------------------------------

def duplicate_question_clusters_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return duplicate_question_clusters(load_curated(spark, raw_dir, "postlinks"))


def linked_post_components_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return linked_post_components(load_curated(spark, raw_dir, "postlinks"))


def answerer_pagerank_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return answerer_pagerank(load_curated(spark, raw_dir, "posts"))


def thread_root_resolution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return thread_root_resolution(load_curated(spark, raw_dir, "posts"))


def tag_communities_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tag_communities(load_curated(spark, raw_dir, "posts"))


# --- the same results in SQL (DuckDB), used by the tests ---------------

DUPLICATE_QUESTION_CLUSTERS_SQL = CURATED_CTES_SQL + """
, e AS (SELECT post_id AS a, related_post_id AS b FROM c_postlinks WHERE link_type_id = 3
        UNION SELECT related_post_id, post_id FROM c_postlinks WHERE link_type_id = 3),
r AS (SELECT * FROM (
        WITH RECURSIVE walk(start, node) USING KEY (start, node) AS (
          SELECT a, a FROM e
          UNION
          SELECT w.start, e.b FROM walk w JOIN e ON e.a = w.node)
        SELECT start, node FROM walk)),
c AS (SELECT start AS post_id, min(node) AS cluster_id FROM r GROUP BY start)
SELECT post_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""
