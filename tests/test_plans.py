"""Physical plan shapes: pruned scans, early group limits, hash joins and no Python in SQL-style jobs."""

from __future__ import annotations

import pytest

from quarry import jobs
from quarry.operators.versions import reduce_posts
from quarry.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reduction_prunes_columns_and_limits_before_the_shuffle(spark, sf001):
    posts = Tables(spark, sf001).posts
    plan = _plan(reduce_posts(posts).select("Id", "Tags"))
    assert "Body" not in plan and "Title" not in plan
    assert plan.index("WindowGroupLimit") != plan.rindex("WindowGroupLimit"), "expected a partial and a final limit"


def test_top_k_per_tag_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_answerers_by_tag(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_tag_bridge_is_a_hash_join(spark, sf001):
    plan = _plan(jobs.tag_bridge(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", [
    "tag_popularity", "tag_cooccurrence", "score_summary_by_tag", "first_answer_latency_by_tag",
    "column_uniqueness", "posts_suite", "user_post_sequence", "xml_scan_dropmalformed", "arrival_dedup",
    "late_arrivals", "body_plain_text", "link_host_counts", "key_violations", "duplicate_post_versions"])
def test_sql_style_jobs_run_without_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", [
    "first_answer_latency_by_tag", "key_violations", "tag_cooccurrence", "score_summary_by_tag", "exact_duplicate_rows",
    "duplicate_post_versions", "table_row_counts", "tag_monthly_trend", "closed_rate_by_month", "edit_lag_stats",
    "body_length_by_type", "posts_with_tags"])
def test_building_a_query_reads_no_rows(spark, sf001, name):
    group = f"building {name}"
    spark.sparkContext.setJobGroup(group, group)
    getattr(jobs, name)(spark, sf001)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Spark starts one small job to read each table's schema: posts, tags and, for the row counts, the arrivals.
    assert len(started) <= (3 if name == "table_row_counts" else 2)
