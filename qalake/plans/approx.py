"""Approximate answers with stated error bounds, and sampling.

Distinct counts use Spark's DataSketches HLL aggregates (``hll_sketch_agg``):
sketches merge map-side, so the most voted post costs one bounded sketch per
task however many votes it has, and small groups stay in the sketch's sparse
mode, which is exact and tiny.  Quantiles use Spark's quantile summaries
(``percentile_approx``), which return actual input values within a bounded rank
error.  Where an exact answer is as cheap as a sketch (tag frequencies, whose
number of distinct keys is small), the exact aggregate is used: it meets any
error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.columns import distinct_tag_tokens, tag_tokens, utc_year_month
from qalake.plans.curated import CURATED_CTES_SQL, load_curated
from qalake.plans.gold import up_down_votes

# Log2 of the HLL sketch sizes.  2^12 registers give about 1.6% standard error,
# keeping every per-post estimate within 10% (six standard errors) and nearly
# all within 5%; 2^16 give about 0.4%, keeping monthly counts within 2%.
POST_VOTERS_LG_K = 12
MONTH_VOTERS_LG_K = 16
QUANTILE_ACCURACY = 10_000
SAMPLE_BUCKETS = 1_000_000


def distinct_estimate(col: str, lg_k: int) -> F.Column:
    """HLL estimate of the distinct non-NULL values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_voters_per_post(votes: DataFrame, lg_k: int = POST_VOTERS_LG_K
                                    ) -> DataFrame:
    """Per post, the estimated number of distinct known users casting up or down votes."""
    v = up_down_votes(votes).filter(F.col("user_id").isNotNull())
    return v.groupBy("post_id").agg(distinct_estimate("user_id", lg_k).alias("voters_estimate"))


def approx_monthly_distinct_voters(votes: DataFrame, lg_k: int = MONTH_VOTERS_LG_K
                                   ) -> DataFrame:
    """Per UTC month: votes by known users (exact) and the estimated distinct voters."""
    v = votes.filter(F.col("user_id").isNotNull())
    return (v.groupBy(utc_year_month("creation_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("votes"),
                 distinct_estimate("user_id", lg_k).alias("voters_estimate")))


def approx_answer_score_quantiles_by_tag(posts: DataFrame,
                                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of answer scores per tag of the answered question."""
    q = posts.filter(F.col("post_type_id") == 1).select(
        F.col("id").alias("parent_id"), distinct_tag_tokens("tags").alias("qtags"))
    a = (posts.filter((F.col("post_type_id") == 2) & F.col("score").isNotNull())
         .select("parent_id", "score"))
    t = a.join(q, "parent_id").select(F.explode("qtags").alias("tag"), "score")
    agg = t.groupBy("tag").agg(
        F.count(F.lit(1)).alias("answers"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("tag", "answers", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def approx_heavy_hitter_tags(posts: DataFrame, share: float = 0.005) -> DataFrame:
    """Tags holding at least ``share`` of all tag uses on questions.

    Uses are counted exactly per tag (partial aggregation keeps the shuffle to
    one row per tag and task); the total is a scalar subquery over those counts.
    """
    uses = (posts.filter(F.col("post_type_id") == 1)
            .select(F.explode(tag_tokens("tags")).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("uses_estimate")))
    total = uses.select(F.sum("uses_estimate")).scalar()
    return uses.filter(F.col("uses_estimate") >= F.lit(share) * total)


def stratified_post_sample(posts: DataFrame, fraction: float = 0.01, seed: int = 42
                           ) -> DataFrame:
    """Each post kept independently with probability ``fraction``, in every year stratum.

    The draw is a hash of the post id and the seed, so a sample depends only on
    the seed, never on how the data happens to be partitioned, and every
    stratum is sampled at the same rate.
    """
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return posts.filter(u < F.lit(int(round(fraction * SAMPLE_BUCKETS))))


# --- jobs ----------------------------------------------------------------

def approx_distinct_voters_per_post_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_voters_per_post(load_curated(spark, raw_dir, "votes"))


def approx_monthly_distinct_voters_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_monthly_distinct_voters(load_curated(spark, raw_dir, "votes"))


def approx_answer_score_quantiles_by_tag_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_answer_score_quantiles_by_tag(load_curated(spark, raw_dir, "posts"))


def approx_heavy_hitter_tags_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_heavy_hitter_tags(load_curated(spark, raw_dir, "posts"))


def stratified_post_sample_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stratified_post_sample(load_curated(spark, raw_dir, "posts"))


# --- exact results in SQL (DuckDB), for checking the error bounds -------

EXACT_DISTINCT_VOTERS_PER_POST_SQL = CURATED_CTES_SQL + """
SELECT post_id, count(DISTINCT user_id) AS voters
FROM c_votes WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND vote_type_id IN (2, 3)
GROUP BY post_id
"""

EXACT_MONTHLY_DISTINCT_VOTERS_SQL = CURATED_CTES_SQL + """
SELECT strftime(creation_date AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS votes,
       count(DISTINCT user_id) AS voters
FROM c_votes WHERE user_id IS NOT NULL GROUP BY 1
"""
