"""Monthly quality figures kept from saved state."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from quarry import schemas
from quarry.plans.quality import posts_suite
from quarry.plans.quality_history import FIGURES_TABLE, add_months, quality_history_by_month
from quarry.plans.quality import posts_check
from quarry.sources.tables import Tables, conform
from quarry.sources.warehouse import Warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_last_month_equals_the_suite_and_earlier_months_stay(spark, odd, workspace):
    posts = Tables(spark, odd).posts
    at_once = Warehouse(spark, workspace + "/a")
    found = quality_history_by_month(posts, at_once, 3000)
    last = found.agg(F.max("month")).first()[0]
    suite = {(r["constraint"], r["constraint_status"]) for r in posts_suite(posts, 3000).collect()}
    assert {(r["constraint"], r["constraint_status"]) for r in found.where(F.col("month") == last).collect()} == suite
    in_parts = Warehouse(spark, workspace + "/b")
    early = quality_history_by_month(posts.where("CreationDate < '2016-05-01'"), in_parts, 3000)
    before = _rows(early)
    after = _rows(quality_history_by_month(posts, in_parts, 3000))
    assert set(before) < set(after) and after == _rows(found)
    version = in_parts.versions()[FIGURES_TABLE]
    add_months(posts, in_parts, posts_check())
    assert in_parts.versions()[FIGURES_TABLE] == version


def test_repeated_keys_are_charged_when_they_repeat(spark, workspace):
    days = [(1, 1), (2, 1), (1, 2), (3, 2), (1, 3), (2, 3), (3, 3), (3, 3)]
    rows = [(i, datetime(2020, m, 5), None if m == 2 else -1) for i, m in days]
    posts = conform(spark.createDataFrame(rows, "Id bigint, CreationDate timestamp_ntz, Score bigint"), schemas.POSTS_SCHEMA)
    warehouse = Warehouse(spark, workspace)
    for month in (2, 3, 4):
        found = quality_history_by_month(posts.where(F.col("CreationDate") < F.lit(datetime(2020, month, 1))), warehouse)
    got = {(r["month"], r["constraint"]): (r["rows"], r["violations"]) for r in found.collect()}
    assert [got[date(2020, m, 1), "Unique(Id)"] for m in (1, 2, 3)] == [(2, 0), (4, 2), (8, 8)]
    assert [got[date(2020, m, 1), "Complete(Score)"] for m in (1, 2, 3)] == [(2, 0), (4, 2), (8, 2)]
    assert quality_history_by_month(posts.where("false"), Warehouse(spark, workspace + "/none")).count() == 0
