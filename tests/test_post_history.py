"""The interval table of post versions, merged in any order."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry import schemas
from quarry.plans.arrivals import daily_posts_upsert
from quarry.plans.post_history import add_versions, arrival_versions, post_history_table, post_version_history, posts_as_of, snapshot_versions
from quarry.sources.tables import Tables, conform
from quarry.sources.warehouse import Warehouse
from quarry.sources.xml_lines import well_formed_rows

START = datetime(2021, 1, 1)


def _versions(spark, rows, source):
    frame = spark.createDataFrame([(i, None if d is None else START + timedelta(days=d), s, f, n) for i, d, s, f, n in rows],
                                  "Id bigint, LastActivityDate timestamp_ntz, Score bigint, file string, line_no bigint")
    whole = conform(frame, schemas.POSTS_SCHEMA)
    if source == "snapshot":
        return snapshot_versions(whole)
    return arrival_versions(frame.select(*[F.col(c) if c in frame.columns else F.lit(None).cast(schemas.POSTS_SCHEMA[c].dataType).alias(c)
                                           for c in schemas.POSTS_NAMES], "file", "line_no"))


def test_order_and_repetition_make_no_difference(spark, workspace):
    draw = random.Random(4)
    snapshot = [(i, draw.choice([None, 0, 3, 5]), draw.randrange(9), None, None) for i in range(12)] + [(1, 3, 50, None, None), (1, 3, 7, None, None)]
    arrivals = [(draw.randrange(15), draw.randrange(8), draw.randrange(9), f"f{draw.randrange(3)}", n) for n in range(60)]
    best = {}
    for i, d, s, f, n in snapshot:
        if d is not None:
            best[i, d] = max(best.get((i, d), (0,)), (1, s, "", 0))
    for i, d, s, f, n in arrivals:
        best[i, d] = max(best.get((i, d), (0,)), (0, 0, f, n, s))
    expected = []
    for i in range(15):
        days = sorted(d for j, d in best if j == i)
        for v, d in enumerate(days, 1):
            b = best[i, d]
            expected.append((i, d, "snapshot" if b[0] else "arrival", b[1] if b[0] else b[4], v, days[v] if v < len(days) else None))
    parts = [(snapshot, "snapshot"), (arrivals[:30], "arrival"), (arrivals[30:], "arrival")]
    for order in ((0, 1, 2), (2, 0, 1)):
        table = post_history_table(Warehouse(spark, f"{workspace}/{order[0]}"), 4)
        for part in order:
            add_versions(table, _versions(spark, *parts[part]))
        days = lambda t: None if t is None else (t - START).days
        rows = sorted((r.Id, days(r.LastActivityDate), r.source, r.Score, r.version, days(r.valid_to)) for r in table.rows().collect())
        assert rows == sorted(expected)
    before = table.warehouse.contents(table.name).folders
    assert add_versions(table, _versions(spark, *parts[1])) == 0
    assert add_versions(table, _versions(spark, [(3, 100, 1, "f9", 1)], "arrival")) == 1
    after = table.warehouse.contents(table.name).folders
    assert len(set(before) - set(after)) == 1
    now = posts_as_of(table.rows(), F.lit(START + timedelta(days=4)))
    assert {(r.Id, r.version) for r in now.collect()} == {(i, v) for i, d, _, _, v, end in expected if d <= 4 and (end is None or end > 4)}


def test_first_versions_are_written_once(spark, workspace):
    table = post_history_table(Warehouse(spark, workspace), 4)
    assert add_versions(table, _versions(spark, [(1, 0, 5, None, None), (1, 0, 7, None, None), (2, 1, 3, None, None)], "snapshot")) == 2
    assert sorted((r.Id, r.Score, r.version) for r in table.rows().collect()) == [(1, 7, 1), (2, 3, 1)]
    assert not os.path.exists(table.warehouse.run_dir)


def test_newest_versions_are_the_merged_posts(spark, odd, workspace):
    t = Tables(spark, odd)
    warehouse = Warehouse(spark, workspace)
    history = post_version_history(t.posts, well_formed_rows(t.post_xml), warehouse)
    newest = history.where("valid_to is null").select("Id", "LastActivityDate", "source", "Body", "Score")
    merged = daily_posts_upsert(t.posts, t.post_xml, warehouse).where("LastActivityDate is not null").select(newest.columns)
    assert newest.count() == merged.count() and newest.exceptAll(merged).isEmpty()
