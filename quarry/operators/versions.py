"""Reducing repeated and re-issued records to one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default ordering of post versions: the latest activity wins, then the higher score.
POST_VERSION_ORDER = ("LastActivityDate", "Score")


def latest_versions(df: DataFrame, key: str = "Id",
                    order: Sequence[str | Column] = POST_VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``.

    ``order`` items are column names or expressions compared in turn (NULL is
    smallest); the remaining columns break any leftover tie, so the pick is
    deterministic. Implemented as ``max(struct(order..., row...))`` per key, an
    aggregate with a map-side partial step, so a key repeated across many
    partitions (a hot group of copies) is combined before the shuffle.
    """
    columns = df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order_cols)]
    payload = F.struct(*order_fields, *[F.col(c) for c in columns if c != key])
    best = df.groupBy(key).agg(F.max(payload).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])


def reduce_posts(posts: DataFrame) -> DataFrame:
    """Posts reduced to one row per Id: latest LastActivityDate, then highest Score.

    Written as ``row_number() = 1`` over each Id so that Catalyst prunes every
    column a job does not use below the window (a job that needs ``Id, Tags``
    never reads or shuffles ``Body``), and Spark's window group limit keeps one
    row per Id in each task before the shuffle, so repeated copies of a post are
    combined map-side. Rows still tied on both keys are identical copies in the
    dump; any of them may be kept.
    """
    w = Window.partitionBy("Id").orderBy(F.col("LastActivityDate").desc_nulls_last(), F.col("Score").desc_nulls_last())
    return posts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
