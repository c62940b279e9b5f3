"""Full-text search over questions: an inverted index with BM25 weights, laid out so that a lookup reads few files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WORD_PATTERN, plain_text
from quarry.plans.common import questions
from quarry.sources.warehouse import Contents, Warehouse, read_staged, stage

INDEX = "question_terms"
#: Folders that the terms are spread over.
BUCKETS = 64
#: How soon repeated terms stop adding weight, and how much long texts are marked down.
K1, B = 1.2, 0.75


def terms(text: Column) -> Column:
    """All maximal runs of letters and digits, lower-cased, in order and with repeats."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(Id, length, term, tf)`` for each term of each text of ``(Id, terms)``, some texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            ids, terms = batch.slice(start, 1000).columns
            length = terms.value_lengths().to_numpy(zero_copy_only=False)
            found = pa.table({"row": np.repeat(np.arange(len(ids)), length), "term": terms.flatten()}).group_by(["row", "term"]).aggregate(
                [([], "count_all")])
            yield from pa.table({"Id": ids.take(found["row"].combine_chunks()), "length": length[found["row"].to_numpy()].astype(np.int64),
                                 "term": found["term"], "tf": found["count_all"]}).to_batches()


def postings(texts: DataFrame, root: str) -> DataFrame:
    """``(term, Id, tf, weight)`` for every term of every text of ``(Id, text)``."""
    spark = texts.sparkSession
    found = texts.select("Id", terms(F.coalesce("text", F.lit(""))).alias("terms"))
    # A text's terms are counted where it is read: grouping them by text and term would hold those of all texts of a task.
    stage(found.mapInArrow(_counted, "Id bigint, length bigint, term string, tf bigint"), root, "postings")
    staged = read_staged(spark, root, "postings")
    documents, total = staged.agg(F.count_distinct("Id"), F.sum("tf")).first()
    mean = (total or 0) / max(documents, 1)
    holding = staged.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("d"))
    rarity = F.log(1 + (documents - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weight = rarity * (K1 + 1) * F.col("tf") / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))
    return staged.join(holding, "term").select("term", "Id", "tf", weight.alias("weight"))


def question_search_index(reduced: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Index title and text of all questions in the warehouse table ``question_terms`` and return its rows.

    Rows are dealt by ranges of (bucket, term, Id) and sorted, so that a term lies in few files of one folder, and a
    very common term is spread over several.
    """
    text = F.concat(F.coalesce("Title", F.lit("")), F.lit(" "), F.coalesce(plain_text(F.col("Body")), F.lit("")))
    weighed = postings(questions(reduced).select("Id", text.alias("text")), warehouse.run_dir)
    order = ["bucket", "term", "Id"]
    laid_out = weighed.withColumn("bucket", _bucket(F.col("term"))).repartitionByRange(*order).sortWithinPartitions(*order)
    warehouse.commit({INDEX: Contents(laid_out.schema, (warehouse.write(INDEX, laid_out, "bucket"),))})
    return warehouse.table(INDEX).drop("bucket")


def lookup(warehouse: Warehouse, text: str) -> DataFrame:
    """The index rows of a search text's terms; only their folders and row groups are read."""
    asked = F.explode(F.array_distinct(terms(F.lit(text)))).alias("term")
    wanted = warehouse.spark.range(1).select(asked).select("term", _bucket(F.col("term")).alias("bucket")).collect()
    index = warehouse.table(INDEX)
    return index.where(F.col("bucket").isin([r["bucket"] for r in wanted]) & F.col("term").isin([r["term"] for r in wanted]))


def search(warehouse: Warehouse, text: str, k: int = 10) -> DataFrame:
    """The ``k`` questions that fit a search text best: ``(Id, score)``, ties by Id."""
    return lookup(warehouse, text).groupBy("Id").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "Id").limit(k)
