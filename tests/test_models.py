import math
from collections import Counter

from pyspark.sql import functions as F

from quarry.plans import models


def test_tags_are_the_best_by_summed_votes_over_all_parts(spark, monkeypatch):
    """Votes and questions are dealt over many tasks; the suggestions are those of plain sums over all votes."""
    monkeypatch.setattr(models, "VOTES", 7)
    monkeypatch.setattr(models, "QUESTIONS", 3)
    tags = [f"t{i}" for i in range(6)]
    asked = {i: (f"w{i % 7} w{i % 5} w{i % 3}" + (" t5?" if i % 20 == 0 else ""), [tags[i % 6], tags[i % 4]]) for i in range(1, 101)}
    rows = spark.createDataFrame([(i, 1, t, "".join(f"<{n}>" for n in sorted(set(ns)))) for i, (t, ns) in asked.items()],
                                 "Id bigint, PostTypeId bigint, Title string, Tags string").selectExpr("*", "cast(NULL as string) Body")
    known = spark.createDataFrame(list(enumerate(tags)), "Id bigint, TagName string")

    train = {i: (set(t.split()), set(ns)) for i, (t, ns) in asked.items() if i % 10}
    with_word = Counter(w for ws, _ in train.values() for w in ws)
    with_both = Counter((w, n) for ws, ns in train.values() for w in ws for n in ns)
    frequent = Counter(n for _, ns in train.values() for n in ns)
    expected = {}
    for i, (title, _) in asked.items():
        if i % 10 == 0:
            score = {n: -1 / frequent[n] for n in sorted(frequent, key=lambda n: (-frequent[n], n))[:3]}
            for n in tags:
                votes = sum(with_both[w, n] / with_word[w] * math.log(len(train) / with_word[w])
                            for w in set(title.replace("?", "").split()) if with_both[w, n] > 1)
                votes += 100 * (f"{n}?" in title)
                if votes:
                    score[n] = votes
            expected[i] = sorted(score, key=lambda n: (-round(score[n], 9), n))[:3]
    found = {r.Id: r.suggested for r in models.tag_recommender(rows, known).collect()}
    assert found == expected


def test_topics_read_each_text_once(spark):
    """However often the training goes through the questions, their bodies are read a single time."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def body(i):
        read.add(1)
        return f"<p>{'red green blue' if i % 2 else 'one two three'}</p>"

    posts = spark.range(40).selectExpr("id as Id", "1L as PostTypeId", "'about' as Title").withColumn("Body", body("Id"))
    found = {r.Id: (r.topic, r.topic_terms) for r in models.question_topic_clusters(posts, k=2, top_terms=3).collect()}
    assert len(found) == 40 and {found[i][0] for i in range(0, 40, 2)} != {found[i][0] for i in range(1, 40, 2)}
    assert read.value == 40
