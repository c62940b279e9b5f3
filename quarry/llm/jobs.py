"""Runnable jobs on text corpora: each takes a session and the folder holding the input tables.

The folder holds ``documents.parquet`` and, where a job needs them, ``pages``, ``benchmark``, ``labels`` or
``embeddings``. Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.benchmark_leaks import benchmark_leaks
from quarry.llm.credentials import default_vocabulary, secret_report
from quarry.llm.exact_search import highest_products_of_every
from quarry.llm.lines import drop_repeated_chunks
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import packed_pieces
from quarry.llm.pages import main_texts
from quarry.llm.quality import quality_scores
from quarry.llm.repeats import repeat_report
from quarry.llm.token_files import token_file_index
from quarry.llm.tokens import default_tokenizer
from quarry.llm.vectors import neighbours_of_every
from quarry.llm.whitening import whitening_report


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return repeat_report(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(table(spark, data_dir, "pages"))


def leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark items."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), short_items=True)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in every document."""
    return secret_report(table(spark, data_dir, "documents"), default_vocabulary())


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return packed_pieces(table(spark, data_dir, "documents"), default_tokenizer())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return neighbours_of_every(table(spark, data_dir, "embeddings"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as files of token ids, described as read back."""
    return token_file_index(table(spark, data_dir, "documents"), default_tokenizer())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages of several lines that occur earlier in the corpus."""
    return drop_repeated_chunks(table(spark, data_dir, "documents")).drop("others")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    return highest_products_of_every(table(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates along the eight largest principal components, scaled to variance 1."""
    return whitening_report(table(spark, data_dir, "embeddings"))
