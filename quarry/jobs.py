"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``posts.parquet``, ``tags.parquet`` and ``post_xml.parquet``.
Jobs that write (staging, the warehouse, job state) put their output under
:func:`quarry.session.workspace_dir`. Every job returns a DataFrame; none
collects table data to the driver.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import arrivals as AR
from quarry.plans import daily_load as DL
from quarry.plans import load as L
from quarry.plans import merging
from quarry.plans import models as M
from quarry.plans import network as N
from quarry.plans import post_history as PH
from quarry.plans import posts as P
from quarry.plans import quality as Q
from quarry.plans import quality_history as QH
from quarry.plans import quarantine
from quarry.plans import search
from quarry.plans import tags as TG
from quarry.plans.common import load_reduced
from quarry.session import workspace_dir
from quarry.sources.tables import Tables
from quarry.sources.warehouse import Warehouse


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """The workspace folder of one input folder, so runs over different inputs never mix state."""
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{workspace_dir(spark).rstrip('/')}/{name}-{digest}"


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, dataset_root(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, data_dir)
    return t, load_reduced(t.posts)


def _bridge(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame, DataFrame]:
    t, reduced = _inputs(spark, data_dir)
    return t, reduced, TG.bridge_of(reduced, t.tags)


# --------------------------------------------------------------------------- tags

def tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post-tag bridge of the reduced posts."""
    return _bridge(spark, data_dir)[2]


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag names by the number of bridge rows, most used first."""
    return TG.tag_popularity(_bridge(spark, data_dir)[2])


def posts_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced, bridge = _bridge(spark, data_dir)
    return TG.posts_with_tags(reduced, t.tags, bridge)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.tag_cooccurrence(reduced, t.tags)


def tag_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.tag_monthly_trend(reduced, t.tags)


def tag_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.tag_rank_by_month(reduced, t.tags)


def unanswered_questions_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.unanswered_questions_by_tag(reduced, t.tags)


def accepted_answer_rate_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.accepted_answer_rate_by_tag(reduced, t.tags)


def score_summary_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.score_summary_by_tag(reduced, t.tags)


def first_answer_latency_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.first_answer_latency_by_tag(reduced, t.tags)


def code_share_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.code_share_by_tag(reduced, t.tags)


def top_questions_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.top_questions_by_views(reduced, t.tags)


def top_answerers_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.top_answerers_by_tag(reduced, t.tags)


def question_expert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.question_expert_routing(reduced, t.tags)


def tag_synonym_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second site's tag names that look like two spellings of one."""
    t = Tables(spark, data_dir)
    return TG.tag_synonym_candidates(t.clean_posts, t.clean_tags)


def unknown_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.unknown_tag_names(reduced, t.tags)


def unused_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _, bridge = _bridge(spark, data_dir)
    return TG.unused_tags(t.tags, bridge)


def tag_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TG.tag_case_conflicts(Tables(spark, data_dir).tags)


def tag_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _, bridge = _bridge(spark, data_dir)
    return TG.tag_count_reconcile(t.tags, bridge)


def wiki_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.wiki_link_check(reduced, t.tags)


def malformed_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return TG.malformed_tag_lists(reduced, t.tags)


def tags_per_question_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return TG.tags_per_question_histogram(_inputs(spark, data_dir)[1])


def posts_by_tag_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Posts carrying ``name``; by default the tag list's most used name."""
    t, reduced = _inputs(spark, data_dir)
    return TG.posts_by_tag_name(reduced, name if name is not None else TG.most_used_name(t.tags))


def posts_by_bracketed_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts carrying the tag list's first name that itself holds '<' or '>', which only a literal match finds."""
    t, reduced = _inputs(spark, data_dir)
    return TG.posts_by_tag_name(reduced, TG.bracketed_name(t.tags))


# --------------------------------------------------------------------------- quality

def posts_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.posts_suite(Tables(spark, data_dir).posts)


def tags_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.tags_suite(Tables(spark, data_dir).tags)


def bridge_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bridge_suite(_bridge(spark, data_dir)[2])


def quality_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts constraints after each month, adding the months that were not saved before."""
    return QH.quality_history_by_month(Tables(spark, data_dir).posts, warehouse_for(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.column_completeness(t.posts, t.tags)


def column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.column_uniqueness(t.posts, t.tags)


def non_negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.non_negative_share(t.posts, t.tags)


def allowed_values_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.allowed_values_share(Tables(spark, data_dir).posts)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.table_row_counts(t.posts, t.tags, t.post_xml)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.exact_duplicate_rows(Tables(spark, data_dir).posts)


def duplicate_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_post_versions(Tables(spark, data_dir).posts)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _, bridge = _bridge(spark, data_dir)
    return Q.not_null_violations(t.posts, t.tags, bridge)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _, bridge = _bridge(spark, data_dir)
    return Q.key_violations(t.posts, t.tags, bridge)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _, bridge = _bridge(spark, data_dir)
    return Q.foreign_key_orphans(t.posts, t.tags, bridge)


# --------------------------------------------------------------------------- posts, threads, users, content

def answer_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.answer_count_reconcile(_inputs(spark, data_dir)[1])


def question_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.question_thread_summary(_inputs(spark, data_dir)[1])


def self_answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.self_answered_questions(_inputs(spark, data_dir)[1])


def closed_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.closed_rate_by_month(_inputs(spark, data_dir)[1])


def license_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.license_mix_by_year(_inputs(spark, data_dir)[1])


def edit_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.edit_lag_stats(_inputs(spark, data_dir)[1])


def post_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.post_type_mix(_inputs(spark, data_dir)[1])


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.user_activity_summary(_inputs(spark, data_dir)[1])


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_active_users(_inputs(spark, data_dir)[1])


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.user_cohort_retention(_inputs(spark, data_dir)[1])


def user_post_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.user_post_sequence(_inputs(spark, data_dir)[1])


def body_length_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.body_length_by_type(_inputs(spark, data_dir)[1])


def body_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.body_plain_text(_inputs(spark, data_dir)[1])


def link_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.link_host_counts(_inputs(spark, data_dir)[1])


def title_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.title_term_frequency(_inputs(spark, data_dir)[1])


# --------------------------------------------------------------------------- arrival files

def xml_scan_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.xml_scan_permissive(Tables(spark, data_dir).post_xml)


def xml_scan_dropmalformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.xml_scan_dropmalformed(Tables(spark, data_dir).post_xml)


def xml_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.xml_schema_inference(Tables(spark, data_dir).post_xml)


def xml_unknown_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.xml_unknown_attributes(Tables(spark, data_dir).post_xml)


def dump_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.dump_file_intake(Tables(spark, data_dir).post_xml, warehouse_for(spark, data_dir))


def arrival_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.arrival_dedup(Tables(spark, data_dir).post_xml)


def daily_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AR.daily_posts_upsert(t.posts, t.post_xml, warehouse_for(spark, data_dir))


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day of arrivals that is not in the warehouse yet; one row per loaded day."""
    t = Tables(spark, data_dir)
    return DL.daily_warehouse_load(t.posts, t.tags, t.post_xml, Warehouse(spark, f"{dataset_root(spark, data_dir)}/daily"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AR.late_arrivals(t.posts, t.post_xml)


def daily_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AR.daily_arrival_stats(t.posts, t.post_xml)


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of every post with the time each was current, kept as a warehouse table."""
    t = Tables(spark, data_dir)
    return PH.post_version_history(t.posts, AR.xml_scan_dropmalformed(t.post_xml), warehouse_for(spark, data_dir))


def incremental_bridge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AR.incremental_bridge_update(t.posts, t.tags, t.post_xml, warehouse_for(spark, data_dir))


# --------------------------------------------------------------------------- load and warehouse

def _staged(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Stage the tables in a folder of this run; returns it and the counts."""
    t, root = Tables(spark, data_dir), warehouse_for(spark, data_dir).run_dir
    return root, L.staged_tables(t.posts, t.tags, root)


def staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir)[1]


def staged_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.staged_schema_report(spark, _staged(spark, data_dir)[0])


def sql_over_staged_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sql_over_staged_views(spark, _staged(spark, data_dir)[0])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _, bridge = _bridge(spark, data_dir)
    results = Q.all_results(t.posts, t.tags, bridge)
    return L.quality_gate(results, warehouse_for(spark, data_dir))


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    t, _, bridge = _bridge(spark, data_dir)
    return L.warehouse_publish(t.posts, t.tags, bridge, warehouse_for(spark, data_dir))


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return its 44 recorded results.

    Raises :class:`quarry.plans.load.LoadRejected`, which carries the results, unless everything passed
    and was published.
    """
    t = Tables(spark, data_dir)
    return L.run_full_load(t.posts, t.tags, warehouse_for(spark, data_dir))


def xml_dump_load(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Load ``Posts.xml`` and ``Tags.xml`` of ``dump_dir`` into its warehouse; returns the published posts."""
    return L.load_dumps(f"{dump_dir}/Posts.xml", f"{dump_dir}/Tags.xml", warehouse_for(spark, dump_dir))


def open_questions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.open_questions_table(_inputs(spark, data_dir)[1], warehouse_for(spark, data_dir))


#: The analyst query run by :func:`warehouse_adhoc_query` by default: posts per tag name.
ADHOC_TAG_POSTS_SQL = "SELECT TagName, COUNT(*) AS PostCount FROM posts_tags GROUP BY TagName"


def warehouse_adhoc_query(spark: SparkSession, data_dir: str, statement: str = ADHOC_TAG_POSTS_SQL) -> DataFrame:
    """Run any SQL over the published warehouse tables; naming one that is not published is an error."""
    return warehouse_for(spark, data_dir).sql(statement)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts and tags without the rows that break rules; those are kept apart and reported."""
    t = Tables(spark, data_dir)
    return quarantine.load_with_quarantine(t.posts, t.tags, Warehouse(spark, f"{dataset_root(spark, data_dir)}/quarantine"))


def tag_catalogue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the second site's tables and create its tag catalogue from them."""
    t = Tables(spark, data_dir)
    return L.tag_catalogue_table(t.clean_posts, t.clean_tags, Warehouse(spark, f"{dataset_root(spark, data_dir)}/clean"))


def thread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions with their answers as JSON documents, one per line, in a new folder; returned as read back."""
    documents = P.thread_documents(_inputs(spark, data_dir)[1])
    path = f"{warehouse_for(spark, data_dir).run_dir}/thread_documents"
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


# --------------------------------------------------------------------------- graphs, sketches, samples

def tag_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return N.tag_graph_components(reduced, t.tags)


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return N.tag_pagerank(reduced, t.tags)


def user_answer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.user_answer_pagerank(_inputs(spark, data_dir)[1])


def approx_distinct_users_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return N.approx_distinct_users_by_tag(reduced, t.tags)


def approx_score_quantiles_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return N.approx_score_quantiles_by_tag(reduced, t.tags)


def heavy_hitter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return N.heavy_hitter_tags(reduced, t.tags)


def posts_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.posts_stratified_sample(_inputs(spark, data_dir)[1])


# --------------------------------------------------------------------------- models and similarity

def accepted_answer_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accepted_answer_predictor(_inputs(spark, data_dir)[1])


def question_closure_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.question_closure_predictor(_inputs(spark, data_dir)[1])


def tag_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    t, reduced = _inputs(spark, data_dir)
    return M.tag_recommender(reduced, t.tags)


def question_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.question_topic_clusters(_inputs(spark, data_dir)[1])


def near_duplicate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.near_duplicate_questions(_inputs(spark, data_dir)[1])


def question_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second site's questions asked again in nearly the same words, and which one of each group stays."""
    return merging.question_merge_plan(Tables(spark, data_dir).clean_posts, warehouse_for(spark, data_dir).run_dir)


def question_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.question_search_index(_inputs(spark, data_dir)[1], warehouse_for(spark, data_dir))


def answer_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.answer_quality_features(_inputs(spark, data_dir)[1])


def suggest_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraints suggested by profiling every column of posts and tags."""
    from quarry.operators.profiling import suggest
    t = Tables(spark, data_dir)
    return suggest(t.posts, "posts").unionByName(suggest(t.tags, "tags"))
