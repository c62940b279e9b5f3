"""Inputs shared by many jobs: reduced posts, questions, answers and their tag names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.bridge import post_tag_names
from quarry.operators.versions import reduce_posts
from quarry.schemas import ANSWER, QUESTION

#: DuckDB text of the shared inputs, used by the reference SQL of each job.
REDUCED_POSTS_SQL = """
rp AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC, Score DESC) = 1
),
known AS (SELECT DISTINCT TagName FROM tags WHERE TagName IS NOT NULL),
q AS (SELECT * FROM rp WHERE PostTypeId = 1),
a AS (SELECT * FROM rp WHERE PostTypeId = 2),
qn AS (
  SELECT DISTINCT q.Id, x.TagName
  FROM q, unnest(regexp_extract_all(q.Tags, '<([^<>]*)>', 1)) AS x(TagName)
  WHERE x.TagName IN (SELECT TagName FROM known)
)"""


def with_reduced(sql: str) -> str:
    """Prefix a DuckDB query that may define further CTEs (``, name AS (...)``) with the shared ones."""
    return "WITH " + REDUCED_POSTS_SQL + "\n" + sql.strip()


def questions(reduced: DataFrame) -> DataFrame:
    return reduced.where(F.col("PostTypeId") == QUESTION)


def answers(reduced: DataFrame) -> DataFrame:
    return reduced.where(F.col("PostTypeId") == ANSWER)


def awaiting_answers(reduced: DataFrame) -> DataFrame:
    """The questions that are not closed and have no answer among the posts."""
    answered = answers(reduced).where(F.col("ParentId").isNotNull()).select(F.col("ParentId").alias("Id"))
    return questions(reduced).where(F.col("ClosedDate").isNull()).join(answered, "Id", "left_anti")


def question_names(reduced: DataFrame, tags: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(Id, TagName, *keep)`` for questions: their distinct tokens that are known tag names."""
    return post_tag_names(questions(reduced), tags, keep=keep)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def load_reduced(posts: DataFrame) -> DataFrame:
    return reduce_posts(posts)
