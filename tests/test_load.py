"""The gated load, the warehouse's by-name loading and whole-table switches."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry import schemas
from quarry.operators.versions import reduce_posts
from quarry.plans import load as L
from quarry.plans.quarantine import load_with_quarantine
from quarry.sources.tables import Tables
from quarry.sources.warehouse import Warehouse
from tests.reference import assert_matches


@pytest.fixture()
def inputs(spark, sf001):
    t = Tables(spark, sf001)
    return t.posts, t.tags


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_gate_records_results_and_keeps_warehouse(spark, inputs, workspace):
    posts, tags = inputs
    wh = Warehouse(spark, workspace)
    wh.replace("posts", posts.limit(3), schemas.POSTS_SCHEMA)
    before = _rows(wh.table("posts"))
    with pytest.raises(L.LoadRejected) as err:
        L.run_full_load(posts, tags, wh)
    results = err.value.results
    assert results.count() == 44 and wh.table("check_results").count() == 44
    assert results.where(F.col("constraint_status") != "Success").count() > 0
    assert _rows(wh.table("posts")) == before and not wh.exists("posts_tags")
    assert wh.exists("foreign_key_orphans")
    staged = spark.read.parquet(f"{wh.run_dir}/staging/posts")
    assert staged.count() == posts.count() and staged.columns == schemas.POSTS_NAMES


def _compliant(posts, tags):
    """Test input that meets every constraint: reduced posts with gaps filled, distinct named tags."""
    reduced = reduce_posts(posts).where(F.col("PostTypeId").isin(1, 2, 4, 5, 6, 7))
    fill = {c: F.coalesce(F.col(c), F.lit(d)) for c, d in (
        ("Body", ""), ("AnswerCount", 0), ("Title", "t"), ("ParentId", 0), ("LastEditDate", None),
        ("LastEditorUserId", 0), ("ViewCount", 0), ("Tags", ""), ("OwnerUserId", 0))}
    fill["LastEditDate"] = F.coalesce(F.col("LastEditDate"), F.col("CreationDate"))
    fill["ContentLicense"] = F.lit("CC BY-SA 4.0")
    clean_posts = reduced.withColumns(fill)
    clean_tags = tags.where(F.col("TagName").isNotNull()).dropDuplicates(["TagName"]).withColumns({
        "ExcerptPostId": F.coalesce("ExcerptPostId", F.lit(0).cast("bigint")),
        "WikiPostId": F.coalesce("WikiPostId", F.lit(0).cast("bigint"))})
    return clean_posts, clean_tags


def test_clean_load_publishes_and_rerun_is_identical(spark, inputs, workspace):
    clean_posts, clean_tags = _compliant(*inputs)
    wh = Warehouse(spark, workspace)
    results = L.run_full_load(clean_posts, clean_tags, wh, min_sizes=(1, 1, 1))
    assert results.count() == 44 and results.where(F.col("constraint_status") != "Success").count() == 0
    first = {n: _rows(wh.table(n)) for n in ("posts", "tags", "posts_tags")}
    assert len(first["posts"]) == clean_posts.count()
    assert [f.dataType for f in wh.table("posts").schema.fields] == [f.dataType for f in schemas.POSTS_SCHEMA.fields]
    L.run_full_load(clean_posts, clean_tags, wh, min_sizes=(1, 1, 1))
    assert {n: _rows(wh.table(n)) for n in ("posts", "tags", "posts_tags")} == first


def test_publish_blocks_tables_with_repeated_keys(spark, inputs, workspace):
    posts, tags = inputs
    wh = Warehouse(spark, workspace)
    bridge = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b")], schemas.BRIDGE_SCHEMA)
    report = {r["table_name"]: r for r in L.warehouse_publish(posts, tags, bridge, wh).collect()}
    assert report["posts_tags"]["status"] == "blocked" and report["posts_tags"]["key_violations"] == 1
    assert report["posts"]["status"] == "blocked" and not wh.exists("posts_tags")


def test_append_matches_columns_by_name(spark, workspace):
    wh = Warehouse(spark, workspace)
    wh.create("t", schemas.BRIDGE_SCHEMA)
    wh.append("t", spark.createDataFrame([("x", 2, 1)], "TagName string, TagId bigint, PostId bigint"))
    wh.append("t", spark.createDataFrame([(5,)], "PostId bigint"))
    assert _rows(wh.table("t")) == [(1, 2, "x"), (5, None, None)]
    with pytest.raises(ValueError):
        wh.append("t", spark.createDataFrame([(1,)], "Nope bigint"))
    assert wh.sql("SELECT count(*) AS n FROM t").first()["n"] == 2


def test_tables_replaced_at_once_are_all_committed(spark, workspace):
    def replace(i: int) -> None:
        Warehouse(spark, workspace).replace(f"t{i}", spark.range(i + 1))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(replace, range(16)))
    wh = Warehouse(spark, workspace)
    assert {n: wh.table(n).count() for n in wh.versions()} == {f"t{i}": i + 1 for i in range(16)}


def test_replace_switches_whole_versions(spark, workspace):
    wh = Warehouse(spark, workspace)
    wh.replace("t", spark.createDataFrame([(1,)], "a bigint"))
    first = wh.versions()["t"]
    wh.replace("t", spark.createDataFrame([(2,), (3,)], "a bigint"))
    assert wh.versions()["t"] > first and _rows(wh.table("t")) == [(2,), (3,)]
    assert _rows(spark.read.parquet(wh.path("t", first))) == [(1,)]


def test_tables_from_queries_need_published_ones(spark, data_root, workspace):
    folder = f"{data_root}/sf0.001"
    t, wh = Tables(spark, folder), Warehouse(spark, workspace)
    Warehouse(spark, workspace + "/other").replace("posts_tags", spark.range(1))
    with pytest.raises(AnalysisException):
        wh.sql("SELECT * FROM posts_tags")
    rejected = L.tag_catalogue_table(t.clean_posts.limit(10), t.clean_tags, wh)
    assert rejected.count() == 0 and not wh.exists("tag_catalogue") and not wh.exists("posts")
    for _ in range(2):
        found = L.tag_catalogue_table(t.clean_posts, t.clean_tags, wh)
    bridge = "posts_tags AS (SELECT p.Id AS PostId, t.Id AS TagId FROM posts p JOIN tags t ON contains(p.Tags, '<' || t.TagName || '>'))"
    tables = ", ".join(f"{n} AS (SELECT * FROM read_parquet('{folder}/clean_{n}.parquet'))" for n in ("posts", "tags"))
    assert_matches(found, f"WITH {tables}, {bridge} {L.TAG_CATALOGUE_SQL}", folder)


def test_an_append_that_stops_before_its_commit_leaves_nothing(spark, workspace):
    wh = Warehouse(spark, workspace)
    wh.replace("t", spark.range(2))
    wh.extended("t", spark.range(5, 7))  # written, never committed
    assert _rows(wh.table("t")) == [(0,), (1,)]
    wh.append("t", spark.range(5, 7))
    assert _rows(wh.table("t")) == [(0,), (1,), (5,), (6,)]


def test_each_row_is_set_aside_or_passed_on(spark, odd, workspace):
    t, wh = Tables(spark, odd), Warehouse(spark, workspace)
    report = load_with_quarantine(t.posts, t.tags, wh).collect()
    for name, given in (("posts", t.posts), ("tags", t.tags)):
        aside, passed = wh.table(f"{name}_quarantine"), spark.read.parquet(f"{wh.run_dir}/passed_on/staging/{name}")
        both = aside.drop("broken").unionByName(passed)
        assert both.count() == given.count() and both.exceptAll(given).isEmpty()
        counted = aside.select("Id", F.explode("broken").alias("constraint")).groupBy("Id", "constraint").count()
        assert sorted(map(str, counted.collect())) == sorted(
            str(Row(Id=r["Id"], constraint=r["constraint"], count=r["rows"])) for r in report if r["table_name"] == name)
        key = "Id" if name == "posts" else "TagName"
        assert passed.where(F.col(key).isNull()).count() == 0 and passed.count() == passed.select(key).distinct().count()
    judged = {(r["table_name"], r["constraint"]) for r in report}
    assert {("posts", "Unique(Id)"), ("tags", "Unique(TagName)"), ("tags", "Complete(TagName)")} <= judged


def test_of_repeated_rows_the_best_sound_one_stays(spark, workspace):
    day = datetime(2020, 1, 1)
    base = {"PostTypeId": 1, "CommentCount": 0, "ContentLicense": "CC BY-SA 4.0", "Body": ""}
    rows = [{"Id": 1, "Score": 3, "LastActivityDate": day}, {"Id": 1, "Score": 9, "LastActivityDate": day},
            {"Id": 1, "Score": 99, "LastActivityDate": day, "CommentCount": -1}, {"Id": 2, "Score": None, "LastActivityDate": None}]
    posts = spark.createDataFrame([base | r for r in rows], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.POSTS_SCHEMA))
    tags = spark.createDataFrame([(5, "a", 1, None, None), (3, "a", 1, None, None), (1, "A", 1, None, None), (2, "a", -1, None, None)], schemas.TAGS_SCHEMA)
    found = sorted(tuple(r) for r in load_with_quarantine(posts, tags, Warehouse(spark, workspace)).collect())
    assert found == [("posts", 1, "NonNegative(CommentCount)", 1), ("posts", 1, "Unique(Id)", 1), ("posts", 2, "Complete(LastActivityDate)", 1),
                     ("posts", 2, "Complete(Score)", 1), ("tags", 2, "NonNegative(Count)", 1), ("tags", 5, "Unique(TagName)", 1)]
