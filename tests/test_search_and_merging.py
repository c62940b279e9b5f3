"""The exact set join, the merge plan and the search index against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from quarry import schemas
from quarry.operators import set_join
from quarry.operators.set_join import similar_sets
from quarry.plans import search as index
from quarry.plans.merging import question_merge_plan
from quarry.plans.search import lookup, question_search_index, search
from quarry.sources.tables import conform
from quarry.sources.warehouse import Warehouse


def groups(ids, linked):
    """Connected components by repeated relabelling."""
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if j == i or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("share", [(4, 5), (1, 2)])
def test_set_join_finds_every_pair(spark, share):
    draw = random.Random(7)
    base = [draw.sample(range(40), draw.randint(3, 12)) for _ in range(40)]
    sets = {}
    for i in range(220):
        words = set(draw.choice(base))
        if draw.random() < 0.7:
            words ^= set(draw.sample(range(40), draw.randint(0, 2)))
        sets[i] = sorted(f"w{w}" for w in words)
    frame = spark.createDataFrame([*sets.items(), (900, []), (901, None)], "id bigint, words array<string>")
    found = {frozenset(r) for r in similar_sets(frame, "id", "words", share).collect()}

    def alike(i, j):
        a, b = set(sets[i]), set(sets[j])
        return len(a & b) * share[1] >= len(a | b) * share[0] and bool(a)

    least = {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}
    pairs = {frozenset((i, j)) for i in sets for j in sets if i < j and least[i] == i and least[j] == j and alike(i, j)}
    assert found == pairs | {frozenset((i, least[i])) for i in sets if least[i] != i}


def test_sets_that_share_only_a_few_words_are_not_compared(spark):
    draw = random.Random(3)
    words = [(i, 9, [f"w{w}" for w in sorted(draw.sample(range(60), 9))]) for i in range(400)]
    words += [(1000, 8, words[0][2][:8]), (1001, 10, sorted([*words[1][2], "w99"], key=lambda w: int(w[1:])))]
    pairs = {tuple(r) for r in set_join._may_be_similar(spark.createDataFrame(words, "id bigint, size bigint, words array<string>"), 5, 4).collect()}
    assert {(1000, 0), (1, 1001)} <= pairs and len(pairs) < 500  # a shared word alone would compare thousands of the pairs


def test_merge_plan_follows_chains(spark, workspace):
    titles = {1: "a b c d e", 2: "A, b c d e f!", 3: "b c d e f g", 4: "c d e f g h", 5: "x y z", 6: "z y x x", 7: "x y", 8: "y x", 9: None, 10: "a b c d x y z"}
    scores = {1: 5, 2: 9, 3: 9, 4: 0, 5: 1, 6: 1}
    rows = [(i, 1, t, scores.get(i, 0), None) for i, t in titles.items()] + [(100 + i, 2, None, 0, p) for i, p in enumerate([1, 1, 2, 4, 5, 6, 6])]
    posts = conform(spark.createDataFrame(rows, "Id bigint, PostTypeId bigint, Title string, Score bigint, ParentId bigint"), schemas.POSTS_SCHEMA)
    found = sorted(tuple(r) for r in question_merge_plan(posts, workspace).collect())
    assert found == [(1, 2, 2, 2), (2, 2, 2, 0), (5, 5, 2, 0), (6, 5, 2, 2)]
    chained = sorted(tuple(r)[:3] for r in question_merge_plan(posts, workspace, (5, 7)).collect())
    words = {i: set((t or "").lower().replace(",", "").replace("!", "").split()) for i, t in titles.items()}
    named = [i for i in words if len(words[i]) >= 3]
    label = groups(named, lambda i, j: len(words[i] & words[j]) * 7 >= len(words[i] | words[j]) * 5)
    assert [(i, size) for i, _, size in chained] == [(i, Counter(label.values())[label[i]]) for i in named if Counter(label.values())[label[i]] > 1]


def test_index_weights_and_pruned_lookups(spark, workspace):
    texts = {1: ("Sort a list", "<p>Sort the LIST, sort!</p>"), 2: ("List", None), 3: (None, ""), 4: ("naïve 名前 x2", "a &amp; b"), 5: ("b", "list of lists")}
    rows = [(i, 1, t, b) for i, (t, b) in texts.items()] + [(9, 2, "list", "list")]
    posts = conform(spark.createDataFrame(rows, "Id bigint, PostTypeId bigint, Title string, Body string"), schemas.POSTS_SCHEMA)
    warehouse = Warehouse(spark, workspace)
    found = {(r.term, r.Id): (r.tf, r.weight) for r in question_search_index(posts, warehouse).collect()}
    words = {1: "sort a list sort the list sort", 2: "list", 4: "naïve 名前 x2 a b", 5: "b list of lists"}
    counts = {i: Counter(w.split()) for i, w in words.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    expected = {}
    for i, c in counts.items():
        for t, tf in c.items():
            d = sum(t in other for other in counts.values())
            expected[t, i] = tf, math.log(1 + (4 - d + 0.5) / (d + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * c.total() / mean))
    assert found.keys() == expected.keys()
    assert all(found[k][0] == v[0] and math.isclose(found[k][1], v[1], rel_tol=1e-12) for k, v in expected.items())
    best = search(warehouse, "SORT list").collect()
    assert [r.Id for r in best][0] == 1 and {r.Id for r in best} == {1, 2, 5}
    assert math.isclose(best[0].score, expected["sort", 1][1] + expected["list", 1][1])
    plan = lookup(warehouse, "sort")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(term), EqualTo(term,sort)]" in plan
    assert search(warehouse, "...").count() == 0


def test_terms_are_counted_within_their_text(spark, workspace, monkeypatch):
    plans, stage = [], index.stage

    def noted(df, root, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, root, name)

    monkeypatch.setattr(index, "stage", noted)
    texts = spark.createDataFrame([(i, "a b a " * (i % 7)) for i in range(2500)], "Id bigint, text string").coalesce(1)
    found = {(r.Id, r.term): r.tf for r in index.postings(texts, workspace).collect()}
    assert found == {(i, t): n * (i % 7) for i in range(2500) if i % 7 for t, n in (("a", 2), ("b", 1))}
    assert plans and not any("Aggregate" in plan or "Exchange" in plan for plan in plans)
