"""From raw documents to packed training sequences, in stages that are each written and read again.

Every stage takes a session, the documents that the stages before it kept, and the folder of the other
tables. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.benchmark_leaks import benchmark_leaks
from quarry.llm.jobs import table
from quarry.llm.lines import drop_repeated_chunks
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack
from quarry.llm.quality import keep_good
from quarry.llm.tables import stored
from quarry.llm.tokens import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of several lines that occur earlier in the corpus; a document left without text goes."""
    cut = drop_repeated_chunks(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"),
               "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("others.n_chars"))}
    return cut.select(*(columns.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    leaks = stored(benchmark_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 4096 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
