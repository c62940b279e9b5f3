"""Iterative graph algorithms as DataFrame joins and aggregates.

Each round is a join of the edge list with the current per-node values and a
grouped aggregate, so work is spread by node over the cluster. Per-node values
are checkpointed every round to the cluster's checkpoint folder, which keeps the
plan and lineage short and lets a lost executor's work be recomputed from the
last round only. Only one or two scalars per round (the change, and for
PageRank the dangling mass) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def _persist(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 500) -> DataFrame:
    """PageRank of ``nodes(node)`` over weighted directed ``edges(src, dst, weight)``.

    Each round a node passes ``damping`` of its rank along its out-edges in
    proportion to their weight; the rank of nodes without out-edges is spread
    evenly over all nodes; every node also receives ``(1 - damping) / n``. Ranks
    sum to 1. Rounds stop when the L1 change falls below ``tol``;
    ranks that still change after ``max_rounds`` raise an error.
    Returns ``(node, pagerank)``.
    """
    spark = nodes.sparkSession
    nodes = nodes.select("node").distinct().cache()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], nodes.schema.add("pagerank", "double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")).cache()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    ranks = _persist(nodes.join(has_out, "node", "left").select(
        "node", F.lit(1.0 / n).alias("rank"), F.col("_out").isNull().alias("_dangling")))
    dangling = ranks.where("_dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        contrib = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "node", "left").select(
            "node", (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"), "_dangling",
            F.col("rank").alias("_old"))
        new = _persist(new)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("rank"))), F.lit(0.0)).alias("dm")).first()
        ranks = new.drop("_old")
        dangling = stats["dm"]
        if stats["delta"] < tol:
            return ranks.select("node", F.col("rank").alias("pagerank"))
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node of its connected component (edges taken both ways).

    Alternates two steps until the edges stop changing: every node links its greater neighbours,
    then its lesser ones, to the least node it knows. Long chains halve in each pass, so the number
    of passes grows with the logarithm of a component's size, and there is no limit on it. Only
    grouped minima and joins are used; no task holds a node's neighbours. Returns ``(node, component)``.
    """
    links = _persist(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                     .where("u <> v").distinct())
    state = None
    while state != (state := _fingerprint(links)):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = _persist(links.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
                      ).alias("e")).select("e.*").where("u <> v").distinct())
    return nodes.select("node").distinct().join(links.select(F.col("u").alias("node"), F.col("v").alias("_to")), "node", "left") \
        .select("node", F.coalesce("_to", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
