"""Learned jobs over questions: outcome predictors, a tag recommender and topic clusters.

All of them train and score with Spark ML or DataFrame aggregates, so the
training set is never gathered on one machine. Predictors and the recommender
hold out the questions whose Id ends in 0 and train on the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tags import token_names
from quarry.functions.text import plain_text, word_set
from quarry.operators.similarity import similar_pairs
from quarry.plans.common import question_names, questions
from quarry.sources.tables import stored



def held_out() -> F.Column:
    """The evaluation split: questions whose Id ends in 0."""
    return F.pmod(F.col("Id"), F.lit(10)) == 0


def _log1p(c: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _text_features(df: DataFrame) -> DataFrame:
    body = F.coalesce(F.col("Body"), F.lit(""))
    title = F.coalesce(F.col("Title"), F.lit(""))
    return df.select(
        "*",
        F.log1p(F.length(body).cast("double")).alias("f_body_len"),
        F.log1p(F.length(title).cast("double")).alias("f_title_len"),
        body.contains("<code>").cast("double").alias("f_code"),
        body.contains("<a href").cast("double").alias("f_link"),
        title.endswith("?").cast("double").alias("f_question_mark"),
        F.coalesce(F.size(token_names(F.col("Tags"))), F.lit(0)).cast("double").alias("f_tags"),
        (F.year("CreationDate") - 2010).cast("double").alias("f_year"),
        F.hour("CreationDate").cast("double").alias("f_hour"),
        (F.col("OwnerUserId").isNull()).cast("double").alias("f_no_owner"),
    )


def _fit_predict(df: DataFrame, features: list[str], label: F.Column, text: bool = False,
                 reg: float = 0.01) -> DataFrame:
    """Logistic regression trained on non-held-out rows; ``(Id, probability, label)`` for held-out rows."""
    data = df.withColumn("label_bool", label).withColumn("label", F.col("label_bool").cast("double"))
    stages = []
    cols = list(features)
    if text:
        data = data.withColumn("_words", F.concat(
            word_set(F.coalesce(F.col("Title"), F.lit(""))),
            F.transform(F.coalesce(token_names(F.col("Tags")), F.array().cast("array<string>")),
                        lambda t: F.concat(F.lit("tag:"), t))))
        stages.append(HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 14))
        cols.append("_tf")
    stages += [VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"),
               LogisticRegression(maxIter=50, regParam=reg, elasticNetParam=0.0)]
    model = Pipeline(stages=stages).fit(data.where(~held_out()))
    scored = model.transform(data.where(held_out()))
    return scored.select("Id", vector_to_array("probability")[1].alias("probability"),
                         F.col("label_bool").alias("label"))


def accepted_answer_predictor(reduced: DataFrame) -> DataFrame:
    """Probability that a question ends up with an accepted answer, from its own columns only."""
    qs = _text_features(questions(reduced)).select(
        "*", _log1p("ViewCount").alias("f_views"), F.col("Score").cast("double").alias("f_score"),
        _log1p("AnswerCount").alias("f_answers"), (F.coalesce("AnswerCount", F.lit(0)) == 0).cast("double")
        .alias("f_unanswered"), _log1p("CommentCount").alias("f_comments"),
        _log1p("FavoriteCount").alias("f_favorites"), F.col("ClosedDate").isNotNull().cast("double").alias("f_closed"))
    feats = [c for c in qs.columns if c.startswith("f_")]
    return _fit_predict(qs, feats, F.col("AcceptedAnswerId").isNotNull())


def question_closure_predictor(reduced: DataFrame) -> DataFrame:
    """Probability that a question gets closed, from its score, views, text shape, tags, date and owner.

    Score carries most of the signal, so it enters as the value, its negative part
    and a negative flag; hashed title words were tried and only added noise.
    """
    base = _text_features(questions(reduced))
    score = F.col("Score").cast("double")
    qs = base.select(
        "Id", "ClosedDate", *[c for c in base.columns if c.startswith("f_")],
        _log1p("ViewCount").alias("f_views"), score.alias("f_score"),
        F.least(score, F.lit(0.0)).alias("f_score_negative_part"), (score < 0).cast("double").alias("f_negative"),
        (F.log1p(F.greatest(score, F.lit(0.0))) - F.log1p(F.greatest(-score, F.lit(0.0)))).alias("f_score_log"))
    feats = [c for c in qs.columns if c.startswith("f_")]
    return _fit_predict(qs, feats, F.col("ClosedDate").isNotNull(), reg=0.1)


# --------------------------------------------------------------------------- tag recommender

#: Votes and questions that one task of the recommender holds at once.
VOTES, QUESTIONS = 2_000_000, 40_000


def _question_words() -> F.Column:
    """The distinct words of a question's title and body."""
    return word_set(F.concat_ws(" ", F.coalesce(F.col("Title"), F.lit("")), plain_text(F.coalesce(F.col("Body"), F.lit("")))))


def _title_pieces() -> F.Column:
    """Whitespace-separated title pieces without trailing punctuation (tag names keep their dots and dashes).

    Each begins with a colon, which no word holds.
    """
    pieces = F.split(F.coalesce(F.col("Title"), F.lit("")), r"\s+")
    return F.array_distinct(F.transform(pieces, lambda p: F.concat(F.lit(":"), F.regexp_replace(p, r"[?!.,;:]+$", ""))))


def _best_tags(asked: pa.Table, votes: pa.Table, k: int) -> pa.Table:
    """The ``k`` tag names with the highest summed votes for each question of ``(Id, words)``."""
    names, tag = np.unique(votes["TagName"].to_numpy(), return_inverse=True)
    order = np.argsort(tag, kind="stable")
    known = pc.unique(votes["word"])
    word = pc.index_in(votes["word"], known).to_numpy()[order]
    order = order[np.argsort(word, kind="stable")]
    tag, vote = tag[order], votes["v"].to_numpy()[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(known)))])
    words = asked["words"].combine_chunks()
    found = pc.fill_null(pc.index_in(words.flatten(), known), -1).to_numpy()
    ends = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
    rows, best, scores = [], [], []
    for row, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        at = found[start:end]
        at = at[at >= 0]
        if not len(at):
            continue
        cast = np.concatenate([np.arange(first[i], first[i + 1]) for i in at])
        score = np.bincount(tag[cast], vote[cast], len(names))
        least = np.partition(score, -k)[-k] if len(score) > k else 0
        top = np.flatnonzero((score >= least) & (score > 0))
        top = top[np.lexsort([top, -score[top]])][:k]
        rows.append(np.full(len(top), row))
        best.append(top)
        scores.append(score[top])
    rows, best, scores = (np.concatenate(x) if x else np.zeros(0, int) for x in (rows, best, scores))
    return pa.table({"Id": asked["Id"].take(pa.array(rows)), "TagName": pa.array(names[best], pa.string()),
                     "score": pa.array(scores.astype(float))})


def tag_recommender(reduced: DataFrame, tags: DataFrame, k: int = 3, title_boost: float = 100.0,
                    min_pair_count: int = 2, min_idf: float = 0.1) -> DataFrame:
    """Suggest ``k`` known tag names per held-out question from its title and body.

    Learned from training questions: for each word ``w`` and tag ``t``, the vote
    ``P(t | w) * log(N / c(w))`` (tags seen with the word, weighted by how rare
    the word is); pairs seen fewer than ``min_pair_count`` times and words in
    nearly every question (``idf < min_idf``) carry no vote. A question scores
    each tag by the summed votes of its distinct words, plus ``title_boost``
    when the tag's name is a piece of its title. The best ``k`` are suggested,
    topped up with the most frequent training tags when fewer are found.
    """
    spark = reduced.sparkSession
    names = question_names(reduced, tags).groupBy("Id").agg(F.collect_list("TagName").alias("names"))
    labelled = stored(questions(reduced).join(names, "Id").select(
        "Id", "names", _question_words().alias("words"), _title_pieces().alias("pieces")), "questions")
    train, held = labelled.where(~held_out()), labelled.where(held_out())
    n_train = float(train.count())
    tag_freq = train.select(F.explode("names").alias("TagName")).groupBy("TagName").agg(F.count(F.lit(1)).alias("ct"))
    train_words = train.select("names", F.explode("words").alias("word"))
    word_freq = train_words.groupBy("word").agg(F.count(F.lit(1)).alias("cw")).withColumn(
        "idf", F.log(F.lit(n_train) / F.col("cw"))).where((F.col("cw") >= 2) & (F.col("idf") >= min_idf))
    pair = train_words.select("word", F.explode("names").alias("TagName")).groupBy("word", "TagName").agg(
        F.count(F.lit(1)).alias("cwt"))
    votes = pair.where(F.col("cwt") >= min_pair_count).join(word_freq, "word").select(
        "word", "TagName", (F.col("cwt") / F.col("cw") * F.col("idf")).alias("v"))
    # A piece of a title votes for the tag of that name.
    votes = stored(votes.unionByName(tag_freq.select(
        F.concat(F.lit(":"), "TagName").alias("word"), "TagName", F.lit(title_boost).alias("v"))), "votes")
    # Common words vote for most tags. So some questions and all votes for some tags meet in one task, which sums
    # the votes on the spot: only the best tags of each question leave it, not a row for each word and tag.
    blocks, parts = -(-votes.count() // VOTES), -(-held.count() // QUESTIONS)
    if not blocks or not parts:
        return spark.createDataFrame([], "Id bigint, suggested array<string>")
    asked = held.select("Id", F.concat("words", "pieces").alias("words"), F.pmod(F.xxhash64("Id"), F.lit(parts)).alias("part"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    cast = votes.select("*", F.pmod(F.xxhash64("TagName"), F.lit(blocks)).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"))
    found = asked.groupBy("block", "part").cogroup(cast.groupBy("block", "part")).applyInArrow(
        lambda some, theirs: _best_tags(some, theirs, k), "Id bigint, TagName string, score double")
    top = [(r["TagName"], r["ct"]) for r in tag_freq.orderBy(F.col("ct").desc(), F.col("TagName")).limit(k).collect()]
    fallback = F.array(*[F.struct(F.lit(n).alias("TagName"), F.lit(-1.0 / c).alias("score")) for n, c in top])
    fill = held.select("Id", F.explode(fallback).alias("_f")).select("Id", "_f.TagName", "_f.score")
    scores = found.unionByName(fill).groupBy("Id", "TagName").agg(F.max("score").alias("score"))
    w = Window.partitionBy("Id").orderBy(F.col("score").desc(), F.col("TagName"))
    best = scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return best.groupBy("Id").agg(F.array_sort(F.collect_list(F.struct("_r", "TagName"))).alias("_s")).select(
        "Id", F.transform("_s", lambda x: x["TagName"]).alias("suggested"))


# --------------------------------------------------------------------------- topics and near duplicates

def question_topic_clusters(reduced: DataFrame, k: int = 20, top_terms: int = 8, seed: int = 7) -> DataFrame:
    """Cluster questions by TF-IDF of their title and body words (k-means); each with its topic's top terms."""
    qs = questions(reduced)
    # Each step of the training goes through all questions again, so their words are taken from the texts once.
    docs = stored(qs.select("Id", _question_words().alias("words")), "questions")
    pipe = Pipeline(stages=[HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
                            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
                            KMeans(k=k, seed=seed, maxIter=20, featuresCol="features", predictionCol="topic")])
    assigned = stored(pipe.fit(docs).transform(docs).select("Id", "words", F.col("topic").cast("int").alias("topic")), "topics")
    counts = stored(assigned.select("topic", F.explode("words").alias("term")).groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n")), "terms")
    doc_freq = counts.groupBy("term").agg(F.sum("n").alias("df"))
    lift = counts.join(doc_freq, "term").select("topic", "term", (F.col("n") * F.col("n") / F.col("df")).alias("s"))
    w = Window.partitionBy("topic").orderBy(F.col("s").desc(), F.col("term"))
    terms = lift.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_terms).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
    terms = terms.select("topic", F.transform("_t", lambda x: x["term"]).alias("topic_terms"))
    return assigned.join(terms, "topic", "left").select("Id", "topic", "topic_terms")


def near_duplicate_questions(reduced: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of questions whose title word sets have Jaccard similarity at least ``threshold``."""
    qs = questions(reduced).where(F.col("Title").isNotNull()).select("Id", word_set(F.col("Title")).alias("w"))
    return similar_pairs(qs.where(F.size("w") >= 3), "Id", "w", threshold)
