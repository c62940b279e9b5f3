"""The keyed tag join equals the literal substring join, including names that hold brackets."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.tags import has_tag
from quarry.operators.bridge import tag_bridge

TAGS = [(1, "java"), (2, "javascript"), (3, "c++"), (4, "r"), (5, None), (6, "a><b"), (7, ""), (8, "x>y"), (9, "p<q")]


def _posts(spark, rows):
    return spark.createDataFrame(rows, "Id bigint, Tags string")


def _tags(spark, rows=TAGS):
    return spark.createDataFrame(rows, "Id bigint, TagName string")


def _literal(posts, tags):
    joined = posts.alias("p").join(tags.alias("t"), has_tag(F.col("p.Tags"), F.col("t.TagName")))
    return {(r[0], r[1]) for r in joined.select("p.Id", "t.Id").collect()}


def _keyed(posts, tags):
    return {(r["PostId"], r["TagId"]) for r in tag_bridge(posts, tags).collect()}


def test_edge_cases(spark):
    posts = _posts(spark, [
        (1, "<java><c++>"), (2, "<javascript>"), (3, "<java><java>"), (4, None), (5, ""), (6, "<Java>"),
        (7, "<nope><r>"), (8, "|java|r|"), (9, "<<r>>"), (10, "<a><b>"), (11, "<>"), (12, "<x>y>"), (13, "<p<q>"),
    ])
    got = _keyed(posts, _tags(spark))
    assert got == {(1, 1), (1, 3), (2, 2), (3, 1), (7, 4), (9, 4), (10, 6), (11, 7), (12, 8), (13, 9)}
    assert got == _literal(posts, _tags(spark))


def test_one_row_per_post_and_tags_row(spark):
    posts = _posts(spark, [(1, "<a><a><b>")])
    tags = _tags(spark, [(10, "a"), (11, "a"), (12, "b")])
    rows = tag_bridge(posts, tags).collect()
    assert sorted((r["PostId"], r["TagId"]) for r in rows) == [(1, 10), (1, 11), (1, 12)]


def test_plan_is_a_hash_join(spark):
    plan = tag_bridge(_posts(spark, [(1, "<a>")]), _tags(spark))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


alphabet = st.sampled_from(list("ab<>"))
names = st.text(alphabet, min_size=0, max_size=4)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12)), min_size=1, max_size=6),
       st.lists(st.one_of(st.none(), names), min_size=1, max_size=6))
def test_keyed_join_equals_literal_join(spark, tag_lists, tag_names):
    posts = _posts(spark, list(enumerate(tag_lists)))
    tags = _tags(spark, list(enumerate(tag_names)))
    assert _keyed(posts, tags) == _literal(posts, tags)
