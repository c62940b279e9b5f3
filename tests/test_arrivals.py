"""Laws of the arrival jobs: the merge, late rows, daily statistics and the incremental bridge."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators.bridge import tag_bridge
from quarry.operators.versions import reduce_posts
from quarry.plans import arrivals as AR
from quarry.sources import xml_lines as X
from quarry.sources.tables import Tables
from quarry.sources.warehouse import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_merge_prefers_strictly_later_arrivals(spark, odd):
    t = Tables(spark, odd)
    merged = AR.merge_versions(t.posts, t.post_xml)
    assert merged.count() == merged.select("Id").distinct().count()
    snap = reduce_posts(t.posts).select("Id", F.col("LastActivityDate").alias("s"))
    arr = AR.arrival_dedup(t.post_xml).select("Id", F.col("LastActivityDate").alias("a"))
    expected = snap.join(arr, "Id", "full_outer").select(
        "Id", F.when(F.col("s").isNull() | (F.col("a") > F.col("s")), "arrival").otherwise("snapshot").alias("src"))
    assert _rows(merged.select("Id", "source")) == _rows(expected)


def test_upsert_publishes_and_is_idempotent(spark, sf001, workspace):
    t = Tables(spark, sf001)
    wh = Warehouse(spark, workspace)
    first = _rows(AR.daily_posts_upsert(t.posts, t.post_xml, wh))
    published = _rows(wh.table("posts"))
    assert _rows(AR.daily_posts_upsert(t.posts, t.post_xml, wh)) == first
    assert _rows(wh.table("posts")) == published and len(published) == len(first)
    assert wh.table("arrival_quarantine").count() == X.malformed_rows(t.post_xml).count()


def test_incremental_bridge_changes_rebuild_the_merged_bridge(spark, sf001, workspace):
    t = Tables(spark, sf001)
    old = tag_bridge(reduce_posts(t.posts), t.tags)
    merged_posts = AR.merge_versions(t.posts, t.post_xml).drop("source")
    changes = AR.bridge_changes(t.posts, t.tags, t.post_xml)
    applied = AR.apply_bridge_changes(old, changes)
    assert _rows(applied) == _rows(tag_bridge(merged_posts, t.tags).select(*schemas.BRIDGE_NAMES))
    assert _rows(AR.apply_bridge_changes(applied, changes)) == _rows(applied)
    wh = Warehouse(spark, workspace)
    AR.incremental_bridge_update(t.posts, t.tags, t.post_xml, wh)
    AR.incremental_bridge_update(t.posts, t.tags, t.post_xml, wh)
    assert _rows(wh.table("posts_tags")) == _rows(applied)


def test_daily_stats_add_up(spark, odd):
    t = Tables(spark, odd)
    stats = AR.daily_arrival_stats(t.posts, t.post_xml)
    totals = stats.agg(*[F.sum(c).alias(c) for c in ("lines", "repeated_lines", "row_lines", "malformed_lines",
                                                     "late_rows")]).first()
    verdicts = X.file_verdicts(t.post_xml).agg(F.sum("row_lines"), F.sum("malformed_lines")).first()
    assert totals["lines"] == t.post_xml.count()
    assert totals["lines"] - totals["repeated_lines"] == X.unique_lines(t.post_xml).count()
    assert (totals["row_lines"], totals["malformed_lines"]) == tuple(verdicts)
    assert totals["late_rows"] == AR.late_arrivals(t.posts, t.post_xml).count()
