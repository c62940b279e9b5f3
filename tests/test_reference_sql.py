"""Every job with reference SQL returns exactly the rows the SQL states, on clean and odd data."""

from __future__ import annotations

import pytest

from quarry import jobs
from quarry.plans import load as L
from quarry.plans import posts as P
from quarry.plans import quality as Q
from quarry.plans import tags as TG
from tests.reference import assert_matches

CASES = {
    "tag_bridge": TG.TAG_BRIDGE_SQL,
    "tag_popularity": TG.TAG_POPULARITY_SQL,
    "posts_with_tags": TG.POSTS_WITH_TAGS_SQL,
    "tag_cooccurrence": TG.TAG_COOCCURRENCE_SQL,
    "tag_monthly_trend": TG.TAG_MONTHLY_TREND_SQL,
    "tag_rank_by_month": TG.TAG_RANK_BY_MONTH_SQL,
    "unanswered_questions_by_tag": TG.UNANSWERED_QUESTIONS_BY_TAG_SQL,
    "accepted_answer_rate_by_tag": TG.ACCEPTED_ANSWER_RATE_BY_TAG_SQL,
    "score_summary_by_tag": TG.SCORE_SUMMARY_BY_TAG_SQL,
    "first_answer_latency_by_tag": TG.FIRST_ANSWER_LATENCY_BY_TAG_SQL,
    "code_share_by_tag": TG.CODE_SHARE_BY_TAG_SQL,
    "top_questions_by_views": TG.TOP_QUESTIONS_BY_VIEWS_SQL,
    "top_answerers_by_tag": TG.TOP_ANSWERERS_BY_TAG_SQL,
    "question_expert_routing": TG.QUESTION_EXPERT_ROUTING_SQL,
    "tag_synonym_candidates": TG.TAG_SYNONYM_CANDIDATES_SQL,
    "unknown_tag_names": TG.UNKNOWN_TAG_NAMES_SQL,
    "unused_tags": TG.UNUSED_TAGS_SQL,
    "tag_case_conflicts": TG.TAG_CASE_CONFLICTS_SQL,
    "tag_count_reconcile": TG.TAG_COUNT_RECONCILE_SQL,
    "wiki_link_check": TG.WIKI_LINK_CHECK_SQL,
    "malformed_tag_lists": TG.MALFORMED_TAG_LISTS_SQL,
    "tags_per_question_histogram": TG.TAGS_PER_QUESTION_HISTOGRAM_SQL,
    "posts_by_tag_name": TG.POSTS_BY_TAG_NAME_SQL,
    "column_completeness": Q.COLUMN_COMPLETENESS_SQL,
    "column_uniqueness": Q.COLUMN_UNIQUENESS_SQL,
    "non_negative_share": Q.NON_NEGATIVE_SHARE_SQL,
    "allowed_values_share": Q.ALLOWED_VALUES_SHARE_SQL,
    "table_row_counts": Q.TABLE_ROW_COUNTS_SQL,
    "exact_duplicate_rows": Q.EXACT_DUPLICATE_ROWS_SQL,
    "duplicate_post_versions": Q.DUPLICATE_POST_VERSIONS_SQL,
    "not_null_violations": Q.NOT_NULL_VIOLATIONS_SQL,
    "key_violations": Q.KEY_VIOLATIONS_SQL,
    "foreign_key_orphans": Q.FOREIGN_KEY_ORPHANS_SQL,
    "answer_count_reconcile": P.ANSWER_COUNT_RECONCILE_SQL,
    "question_thread_summary": P.QUESTION_THREAD_SUMMARY_SQL,
    "self_answered_questions": P.SELF_ANSWERED_QUESTIONS_SQL,
    "closed_rate_by_month": P.CLOSED_RATE_BY_MONTH_SQL,
    "license_mix_by_year": P.LICENSE_MIX_BY_YEAR_SQL,
    "edit_lag_stats": P.EDIT_LAG_STATS_SQL,
    "post_type_mix": P.POST_TYPE_MIX_SQL,
    "user_activity_summary": P.USER_ACTIVITY_SUMMARY_SQL,
    "monthly_active_users": P.MONTHLY_ACTIVE_USERS_SQL,
    "user_cohort_retention": P.USER_COHORT_RETENTION_SQL,
    "user_post_sequence": P.USER_POST_SEQUENCE_SQL,
    "body_length_by_type": P.BODY_LENGTH_BY_TYPE_SQL,
    "answer_quality_features": P.ANSWER_QUALITY_FEATURES_SQL,
    "link_host_counts": P.LINK_HOST_COUNTS_SQL,
    "title_term_frequency": P.TITLE_TERM_FREQUENCY_SQL,
    "sql_over_staged_views": L.SQL_OVER_STAGED_VIEWS_REFERENCE_SQL,
    "staged_tables": L.STAGED_TABLES_REFERENCE_SQL,
    "open_questions_table": L.OPEN_QUESTIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_tables(spark, odd, name):
    assert_matches(getattr(jobs, name)(spark, odd), CASES[name], odd)


@pytest.mark.parametrize("name", ["tag_bridge", "tag_popularity", "tag_cooccurrence", "score_summary_by_tag",
                                  "question_expert_routing", "tag_synonym_candidates",
                                  "user_post_sequence", "duplicate_post_versions", "key_violations"])
def test_matches_reference_on_sf001(spark, sf001, name):
    assert_matches(getattr(jobs, name)(spark, sf001), CASES[name], sf001)
