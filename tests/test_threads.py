"""Questions exported as documents with their answers."""

from __future__ import annotations

from quarry import jobs
from quarry.operators.versions import reduce_posts
from quarry.plans.common import questions
from quarry.plans.posts import thread_documents
from quarry.sources.tables import Tables


def test_answers_are_nested_in_order(spark):
    columns = "Id bigint, PostTypeId bigint, ParentId bigint, AcceptedAnswerId bigint, Score bigint, Title string, Body string, Tags string"
    posts = spark.createDataFrame([
        (1, 1, None, 4, 0, "one", "q", "<b><a><b>"), (2, 1, None, None, 0, None, None, None),
        (3, 2, 1, None, 9, None, "x", None), (4, 2, 1, None, 1, None, None, None), (6, 2, 1, None, 9, None, "z", None),
        (5, 2, 1, None, 12, None, "y", None), (7, 2, 99, None, 5, None, "absent question", None)], columns)
    one, two = thread_documents(posts).orderBy("Id").collect()
    assert (one["tags"], [tuple(a) for a in one["answers"]]) == (
        ["b", "a"], [(4, 1, True, None), (5, 12, False, "y"), (3, 9, False, "x"), (6, 9, False, "z")])
    assert tuple(two) == (2, None, None, [], [])


def test_documents_survive_being_written(spark, odd):
    documents = jobs.thread_documents(spark, odd)
    posts = reduce_posts(Tables(spark, odd).posts)
    expected = questions(posts).select("Id", "Title", "Body")
    assert documents.count() == expected.count()
    assert documents.select("Id", "Title", "Body").exceptAll(expected).isEmpty()
    assert documents.where("answers is null or tags is null").isEmpty()
