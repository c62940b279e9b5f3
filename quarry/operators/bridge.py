"""The post-to-tag bridge and the per-post tag-name sets derived from ``Tags``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.tags import has_tag, is_plain, match_key, token_names


def post_tokens(posts: DataFrame, id_col: str = "Id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per post and distinct token of its ``Tags``: ``(id_col, token, *keep)``."""
    return posts.select(F.col(id_col), *keep, F.explode(token_names(F.col("Tags"))).alias("token"))


def tag_bridge(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """``(PostId, TagId, TagName)`` for every post whose ``Tags`` holds ``<TagName>``.

    Equivalent to the literal substring join ``Tags LIKE '%<' || TagName || '>%'``
    but planned as a hash join: each post's distinct tokens are joined to the
    tags rows on :func:`match_key`, and only names holding a bracket are then
    re-checked literally. A repeated tag gives one row, NULL or empty lists and
    NULL names give none, and a name held by two tags rows gives one row each.
    """
    tokens = post_tokens(posts, "Id", keep=("Tags",))
    named = tags.where(F.col("TagName").isNotNull()).select(
        F.col("Id").alias("TagId"), "TagName",
        match_key(F.col("TagName")).alias("token"),
        is_plain(F.col("TagName")).alias("_plain"),
    )
    joined = tokens.join(named, "token")
    matched = joined.where(F.col("_plain") | has_tag(F.col("Tags"), F.col("TagName")))
    return matched.select(F.col("Id").alias("PostId"), "TagId", "TagName")


def known_names(tags: DataFrame) -> DataFrame:
    """Distinct non-NULL tag names of the tag list."""
    return tags.where(F.col("TagName").isNotNull()).select("TagName").distinct()


def post_tag_names(posts: DataFrame, tags: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(Id, TagName, *keep)``: each post's distinct tokens that equal a known tag name.

    Names are compared case-sensitively; a name is counted once per post however
    many tags rows hold it.
    """
    tokens = post_tokens(posts, "Id", keep=keep).withColumnRenamed("token", "TagName")
    return tokens.join(known_names(tags), "TagName", "left_semi").select("Id", "TagName", *keep)
