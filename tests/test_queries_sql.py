"""Every query whose result is also stated in SQL, compared with DuckDB on the same raw files.

Runs over the smallest export and over a copy with NULLs, repeated rows and
repeated keys.
"""

import os

import pytest

from qalake.plans import analytics, gold, quality, threads
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "post_counts_by_user": (gold.post_counts_by_user_job, gold.POST_COUNTS_BY_USER_SQL),
    "post_counts_by_user_light": (gold.post_counts_by_user_light_job,
                                  gold.POST_COUNTS_BY_USER_LIGHT_SQL),
    "vote_stats_per_post": (gold.vote_stats_per_post_job, gold.VOTE_STATS_PER_POST_SQL),
    "top_tag_sets": (gold.top_tag_sets_job, gold.TOP_TAG_SETS_SQL),
    "top_tags": (gold.top_tags_job, gold.TOP_TAGS_SQL),
    "user_engagement": (gold.user_engagement_job, gold.USER_ENGAGEMENT_SQL),
    "user_activity": (gold.user_activity_job, gold.USER_ACTIVITY_SQL),
    "badges_summary": (gold.badges_summary_job, gold.BADGES_SUMMARY_SQL),
    "trending_topics_by_month": (gold.trending_topics_by_month_job,
                                 gold.TRENDING_TOPICS_BY_MONTH_SQL),
    "users_reputation_clean": (gold.users_reputation_clean_job,
                               gold.USERS_REPUTATION_CLEAN_SQL),
    "gold_refresh_merge": (gold.gold_refresh_merge, gold.GOLD_REFRESH_MERGE_SQL),
    "column_null_profile": (quality.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    "duplicate_key_report": (quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    "late_rows_report": (quality.late_rows_report, quality.LATE_ROWS_REPORT_SQL),
    "orphan_references": (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "quarantine_invalid_posts": (quality.quarantine_invalid_posts,
                                 quality.QUARANTINE_INVALID_POSTS_SQL),
    "row_count_audit": (quality.row_count_audit, quality.ROW_COUNT_AUDIT_SQL),
    "tag_spelling_variants": (quality.tag_spelling_variants_job,
                              quality.TAG_SPELLING_VARIANTS_SQL),
    "badge_name_variants": (quality.badge_name_variants_job, quality.BADGE_NAME_VARIANTS_SQL),
    "thread_documents": (threads.thread_documents_job, threads.THREAD_DOCUMENTS_SQL),
    "correction_report": (quality.correction_report_job, quality.CORRECTION_REPORT_SQL),
}
for _name in dir(analytics):
    if _name.endswith("_SQL") and hasattr(analytics, f"{_name[:-4].lower()}_job"):
        _q = _name[:-4].lower()
        CASES[_q] = (getattr(analytics, f"{_q}_job"), getattr(analytics, _name))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def export(request):
    raw = os.path.join(data_root(), request.param)
    return raw, duck(raw)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, export, name):
    raw, con = export
    fn, sql = CASES[name]
    assert_same(fn(spark, raw), con, sql)


def test_trending_topics_order(spark, export):
    raw, con = export
    df = gold.trending_topics_by_month_job(spark, raw)
    assert_same(df, con, gold.TRENDING_TOPICS_BY_MONTH_SQL, ordered=True)


def test_top_k_cuts_at_k(spark, export):
    from qalake.plans.curated import load_curated
    raw, _ = export
    posts = load_curated(spark, raw, "posts")
    full = [tuple(r) for r in gold.top_tag_sets(posts, min_questions=1).collect()]
    cut = [tuple(r) for r in gold.top_tag_sets(posts, min_questions=1, k=3).collect()]
    assert cut == full[:3]
