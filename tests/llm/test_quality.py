import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.quality import isotonic, keep_good, quality_scores
from tests.llm.made_up import documents, sentences


def corpus(spark, n: int = 600):
    """Prose is good; shouting, symbols and repetition are bad."""
    texts, labels = {}, []
    for i in range(n):
        draw, good = random.Random(i), i % 2
        texts[i] = sentences(i, draw.randrange(40, 200)) if good else " ".join(
            draw.choice(["BUY!!", "$$$", "now", "NOW", "###"]) for _ in range(draw.randrange(20, 200)))
        labels.append((i, good, "en"))
    return documents(spark, texts | {n: None, n + 1: "", None: "BUY!! NOW"}), spark.createDataFrame(
        labels + [(0, None, "en"), (None, 1, "en"), (10**9, 1, "en")], "doc_id bigint, quality int, lang string")


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    rows = quality_scores(docs, labels).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 603 and 60 < len(held) < 200
    assert np.mean([r.predicted == r.doc_id % 2 for r in held if r.doc_id < 600]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_held_out_labels_are_never_read(spark):
    docs, labels = corpus(spark, 300)
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    turned = labels.withColumn("quality", F.when(out, 1 - F.col("quality")).otherwise(F.col("quality")))
    scores = [{r.doc_id: round(r.score, 9) for r in quality_scores(docs, x).collect()} for x in (labels, turned)]
    assert scores[0] == scores[1]


def test_rejected_documents_go_with_all_columns_of_the_rest(spark):
    docs, labels = corpus(spark, 300)
    kept = keep_good(docs, labels)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.where("doc_id < 300").collect()} == set(range(1, 300, 2))


def test_without_labels_or_documents(spark):
    docs, labels = corpus(spark, 20)
    assert {r.score for r in quality_scores(docs, labels.where("false")).collect()} == {1.0}
    assert quality_scores(docs.where("false"), labels).count() == 0


def test_calibration_curve_rises():
    x, y = isotonic(np.arange(5.0), np.array([0.1, 0.5, 0.3, 0.9, 0.8]), np.array([1, 1, 3, 1, 1]))
    assert (np.diff(y) >= 0).all() and (np.diff(x) >= 0).all() and np.isclose(y[2], 0.35)
