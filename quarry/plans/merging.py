"""Which questions ask the same, and how to merge them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import word_set
from quarry.operators.graph import connected_components
from quarry.operators.set_join import similar_sets
from quarry.plans.common import answers, questions
from quarry.sources.warehouse import read_staged, stage

#: Titles with fewer distinct words say too little to be compared.
LEAST_WORDS = 3


def question_merge_plan(posts: DataFrame, root: str, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Questions whose titles share most of their words, directly or through others, and which one of each group stays.

    Returns per question of a group ``Id``, ``keep_id`` (the highest Score, then the smallest Id), ``group_size`` and
    ``moved_answers``, the answers that move when the question is merged away. ``posts`` has one row per Id.
    """
    titled = questions(posts).where(F.col("Title").isNotNull()).select("Id", "Score", word_set(F.col("Title")).alias("words"))
    stage(similar_sets(titled.where(F.size("words") >= LEAST_WORDS), "Id", "words", share), root, "alike")
    links = read_staged(posts.sparkSession, root, "alike")
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links).withColumnRenamed("node", "Id")
    members = groups.join(titled.select("Id", "Score"), "Id")
    best = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"), F.max_by("Id", F.struct("Score", -F.col("Id"))).alias("keep_id"))
    held = answers(posts).groupBy(F.col("ParentId").alias("Id")).agg(F.count(F.lit(1)).alias("answers"))
    moved = F.when(F.col("Id") == F.col("keep_id"), 0).otherwise(F.coalesce("answers", F.lit(0)))
    return members.join(best, "component").join(held, "Id", "left").select("Id", "keep_id", "group_size", moved.cast("bigint").alias("moved_answers"))
