"""Tag and user graphs, approximate per-tag statistics and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, pagerank
from quarry.operators.sketches import heavy_hitters, stratified_sample
from quarry.plans.common import answers, question_names, questions
from quarry.plans.tags import tag_cooccurrence


def tag_nodes(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag names carried by at least one question."""
    return question_names(reduced, tags).select(F.col("TagName").alias("node")).distinct()


def tag_graph_components(reduced: DataFrame, tags: DataFrame, min_questions: int = 5) -> DataFrame:
    """Clusters of tag names linked by co-use on at least ``min_questions`` questions."""
    pairs = tag_cooccurrence(reduced, tags).where(F.col("questions") >= min_questions)
    edges = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    comp = connected_components(tag_nodes(reduced, tags), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("TagName"), "component", "component_size")


def tag_pagerank(reduced: DataFrame, tags: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of tag names over the co-use graph, edges weighted by shared questions (both directions)."""
    pairs = tag_cooccurrence(reduced, tags)
    edges = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("questions").alias("weight"))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    ranks = pagerank(tag_nodes(reduced, tags), edges, damping)
    return ranks.select(F.col("node").alias("TagName"), "pagerank")


def answer_edges(reduced: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: asker to answerer, weighted by answers, for distinct non-NULL users."""
    qs = questions(reduced).where(F.col("OwnerUserId").isNotNull()).select(
        F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("src"))
    ans = answers(reduced).where(F.col("OwnerUserId").isNotNull()).select("ParentId", F.col("OwnerUserId").alias("dst"))
    pairs = ans.join(qs, "ParentId").where(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def user_answer_pagerank(reduced: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of users on the who-answers-whom graph."""
    edges = answer_edges(reduced).cache()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    return pagerank(nodes, edges, damping).select(F.col("node").alias("OwnerUserId"), "pagerank")


# --------------------------------------------------------------------------- approximate statistics

def approx_distinct_users_by_tag(reduced: DataFrame, tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct askers and answerers per tag name."""
    names = question_names(reduced, tags, keep=("OwnerUserId",))
    askers = names.select("TagName", "OwnerUserId")
    ans = answers(reduced).select(F.col("ParentId").alias("Id"), "OwnerUserId")
    answerers = names.select("Id", "TagName").join(ans, "Id").select("TagName", "OwnerUserId")
    users = askers.unionByName(answerers)
    return users.groupBy("TagName").agg(F.approx_count_distinct("OwnerUserId", rsd).alias("users_approx"))


def approx_score_quantiles_by_tag(reduced: DataFrame, tags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of question score per tag name (rank error at most n / accuracy)."""
    names = question_names(reduced, tags, keep=("Score",))
    q = F.percentile_approx("Score", [0.25, 0.5, 0.75], accuracy)
    agg = names.groupBy("TagName").agg(F.count(F.lit(1)).alias("questions"), q.alias("_q"))
    return agg.select("TagName", "questions", *[F.col("_q")[i].cast("bigint").alias(n)
                                                for i, n in enumerate(("q25", "q50", "q75"))])


def heavy_hitter_tags(reduced: DataFrame, tags: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tag names holding at least ``min_share`` of question-name pairs, found in one summarising pass."""
    names = question_names(reduced, tags)
    found = heavy_hitters(names, "TagName", min_share)
    return found.select(F.col("item").alias("TagName"), F.col("approx_count").alias("approx_pairs"))


def posts_stratified_sample(reduced: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible ``fraction`` sample of posts per (type, creation year), weighted to the stratum size."""
    df = reduced.select("Id", "PostTypeId", "CreationDate", "Score", F.year("CreationDate").alias("_year"))
    sample = stratified_sample(df, ["PostTypeId", "_year"], "Id", fraction, seed)
    return sample.select("Id", "PostTypeId", "CreationDate", "Score", "stratum_size", "weight")
