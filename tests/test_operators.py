"""Graph ranking, components, frequent items, sampling, similarity and chunked sequences against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, pagerank
from quarry.operators.sequences import prior_max_in_group, running_in_group
from quarry.operators.similarity import similar_pairs
from quarry.operators.sketches import heavy_hitters, stratified_sample
from quarry.operators.versions import latest_versions


def _power_iteration(n, edges, d=0.85):
    out = np.zeros(n)
    for s, _, w in edges:
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for s, t, w in edges:
            new[t] += d * r[s] * w / out[s]
        if np.abs(new - r).sum() < 1e-13:
            break
        r = new
    return r


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    n = 12
    edges = [(s, t, float(rng.randint(1, 4))) for s in range(n) for t in range(n) if s != t and rng.random() < 0.2]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r["node"]: r["pagerank"] for r in pagerank(nodes, e).collect()}
    want = _power_iteration(n, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[i] - want[i]) for i in range(n)) < 1e-8


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("g", "f"), ("e", "h")]
    nodes = spark.createDataFrame([(x,) for x in "abcdefghi"], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "h": "d", "f": "f", "g": "f", "i": "i"}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    items = ["hot"] * 3000 + [f"w{i}" for i in range(40) for _ in range(60)] + [f"r{rng.randint(0, 5000)}" for _ in range(6000)]
    df = spark.createDataFrame([(x,) for x in items], "t string").repartition(6)
    got = {r["item"]: r["approx_count"] for r in heavy_hitters(df, "t", 0.01, capacity=200).collect()}
    exact = {k: items.count(k) for k in set(items)}
    n = len(items)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, c in got.items():
        assert exact[k] >= 0.01 * n - 2 * n / 201
        assert exact[k] - n / 201 <= c <= exact[k]


def test_stratified_sample_keeps_every_stratum(spark):
    rows = [(i, i % 3, 2000 + i % 7) for i in range(30000)] + [(100000, 9, 1999)]
    df = spark.createDataFrame(rows, "Id bigint, t bigint, y bigint")
    s = stratified_sample(df, ["t", "y"], "Id", 0.01)
    per = {(r["t"], r["y"]): r for r in s.groupBy("t", "y").agg(F.count(F.lit(1)).alias("k"),
                                                               F.first("stratum_size").alias("n"),
                                                               F.first("weight").alias("w")).collect()}
    assert len(per) == 22 and per[(9, 1999)]["k"] == 1
    assert sum(r["k"] for r in per.values()) in range(200, 420)
    assert all(abs(r["w"] - r["n"] / r["k"]) < 1e-9 for r in per.values())
    assert sorted(s.collect()) == sorted(stratified_sample(df, ["t", "y"], "Id", 0.01).collect())


def test_similar_pairs_match_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(40)]
    sets = []
    for i in range(120):
        base = rng.sample(vocab, 8)
        sets.append((i, base))
        if i % 3 == 0:
            changed = base[:-1] + [rng.choice(vocab)]
            sets.append((1000 + i, sorted(set(changed))))
        if i % 10 == 0:
            sets.append((2000 + i, list(base)))
    df = spark.createDataFrame(sets, "Id bigint, w array<string>")
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in similar_pairs(df, "Id", "w", 0.8).collect()}
    truth = {}
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        j = len(set(x) & set(y)) / len(set(x) | set(y))
        if j >= 0.8:
            truth[(min(a, b), max(a, b))] = j
    assert set(got) <= set(truth)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth) and truth
    assert all(abs(got[k] - truth[k]) < 1e-12 for k in got)


def test_running_in_group_matches_a_plain_window(spark):
    rng = random.Random(2)
    rows = [(i, 0 if i % 3 else rng.randint(1, 20), f"2020-01-{rng.randint(1, 28):02d} {rng.randint(0, 23):02d}:00:00",
             rng.randint(-5, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "Id bigint, u bigint, ts string, s bigint").withColumn("ts", F.to_timestamp("ts"))
    got = running_in_group(df, "u", F.to_date("ts"), ["ts", "Id"], "s", "ts")
    w = Window.partitionBy("u").orderBy("ts", "Id")
    want = df.select("Id", F.row_number().over(w).alias("seq"), F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
                     F.lag("ts").over(w).alias("prev"))
    assert sorted(got.select("Id", "seq", "running", "prev").collect()) == sorted(want.collect())


def test_latest_versions_prefers_order_then_payload(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, 7, "c"), (2, None, "z"), (2, 1, "y")]
    df = spark.createDataFrame(rows, "Id bigint, v bigint, p string")
    got = {r["Id"]: (r["v"], r["p"]) for r in latest_versions(df, "Id", ("v",)).collect()}
    assert got == {1: (7, "c"), 2: (1, "y")}


def test_prior_max_in_group_matches_a_plain_window(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 3), f"f{rng.randint(0, 4)}", i, rng.randint(0, 100)) for i in range(400)]
    df = spark.createDataFrame(rows, "g bigint, file string, line bigint, v bigint")
    got = prior_max_in_group(df, "g", F.struct(F.col("file"), F.floor(F.col("line") / 16)), ["file", "line"], "v")
    w = Window.partitionBy("g").orderBy("file", "line").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prior", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
