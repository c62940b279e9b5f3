"""Days loaded one by one equal the merge of all of them at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators.bridge import tag_bridge
from quarry.operators.quality_state import broken_rules
from quarry.operators.versions import reduce_posts
from quarry.plans.arrivals import file_day, merge_rows
from quarry.plans.daily_load import DailyLoad, daily_warehouse_load
from quarry.plans.quality import posts_check
from quarry.sources.tables import Tables
from quarry.sources.warehouse import BucketedTable, Warehouse
from quarry.sources.xml_lines import well_formed_rows


def _rows(df):
    return sorted(map(str, df.collect()))


def test_days_add_up_and_a_stopped_day_loads_once(spark, odd, workspace, monkeypatch):
    t, warehouse = Tables(spark, odd), Warehouse(spark, workspace)
    lines = t.post_xml.where(file_day(F.col("file")) <= "2025-01-04").cache()
    commit = Warehouse.commit
    left = [3]

    def stop(self, tables, version=None):
        left[0] -= 1
        if not left[0]:
            raise InterruptedError
        commit(self, tables, version)

    monkeypatch.setattr(Warehouse, "commit", stop)
    with pytest.raises(InterruptedError):
        daily_warehouse_load(t.posts, t.tags, lines, warehouse)
    monkeypatch.undo()
    assert warehouse.table("daily_loads").count() == 2  # the start and one day
    report = daily_warehouse_load(t.posts, t.tags, lines, warehouse).orderBy("day").collect()
    sound = lambda df: df.where(F.size(broken_rules(posts_check())) == 0)
    parsed = well_formed_rows(lines).cache()
    merged = merge_rows(sound(t.posts), sound(parsed)).drop("source").cache()
    assert _rows(warehouse.table("posts").select(schemas.POSTS_NAMES)) == _rows(merged.select(schemas.POSTS_NAMES))
    bridge = tag_bridge(merged, t.tags)
    assert _rows(warehouse.table("posts_tags").select(schemas.BRIDGE_NAMES)) == _rows(bridge.select(schemas.BRIDGE_NAMES))
    before = sound(reduce_posts(sound(t.posts)))
    assert report[-1].posts_rows == merged.count() == before.count() + sum(r.inserted for r in report)
    assert bridge.count() - tag_bridge(before, t.tags).count() == sum(r.tags_added - r.tags_removed for r in report)
    assert sum(r.set_aside for r in report) == parsed.count() - sound(parsed).count()
    versions = warehouse.versions()
    daily_warehouse_load(t.posts, t.tags, lines, warehouse)
    assert warehouse.versions() == versions


def test_untouched_buckets_keep_their_files(spark, odd, workspace):
    t, warehouse = Tables(spark, odd), Warehouse(spark, workspace)
    load = DailyLoad(t.posts, t.tags, warehouse)
    before = warehouse.contents("posts").folders
    one = t.post_xml.where("text like '%<row %' and file like '%2025-01-02%'").orderBy("line_no").limit(1)
    load.load(one)
    after = warehouse.contents("posts").folders
    assert len(set(before) - set(after)) <= 1 and len(before) == 8
    assert set(before) < set(after)  # the changed post lies beside them


def test_changes_lie_beside_the_buckets_until_they_are_many(spark, workspace):
    warehouse = Warehouse(spark, workspace)
    pairs = spark.range(40).selectExpr("id as a", "explode(array(1L, 2L)) as b")
    table = BucketedTable(warehouse, "pairs", pairs.schema, "a", 4)
    warehouse.commit({"pairs": table.rewritten(pairs, [0, 1, 2, 3])})
    buckets = set(warehouse.contents("pairs").folders)
    expected = {(r.a, r.b) for r in pairs.collect()}
    for changes in ([(1, 7, None), (2, None, True), (99, 1, None)], [(1, 8, None), (1, 9, None), (1, None, True)]):
        warehouse.commit({"pairs": table.merged(spark.createDataFrame(changes, "a bigint, b bigint, removed boolean"))})
        expected = {x for x in expected if x[0] not in {c[0] for c in changes}} | {c[:2] for c in changes if not c[2]}
        assert _rows(warehouse.table("pairs")) == sorted(f"Row(a={a}, b={b})" for a, b in expected)
        assert buckets < set(warehouse.contents("pairs").folders)
    with pytest.raises(ValueError, match="as a whole"):
        table.rows([1])
    warehouse.commit({"pairs": table.merged(spark.range(60).selectExpr("id as a", "0L as b"))})
    assert _rows(warehouse.table("pairs")) == sorted([*(f"Row(a={a}, b=0)" for a in range(60)), "Row(a=99, b=1)"])
    assert not BucketedTable.changes(warehouse.contents("pairs"))
