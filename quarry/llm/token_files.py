"""Token ids as Parquet list columns, written in document order and readable in part."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import word_encoder
from quarry.session import checkpoint_dir

#: Layout of the files: ids by dictionary, the columns of numbers by delta, row groups small enough
#: to be skipped by their statistics, and pages small enough for the page index to pick a few documents.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#block_start": "false",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write each text's token ids, ended by ``end_id``, to Parquet files in ascending ``doc_id`` order.

    Columns: ``doc_id``, ``block`` (the range of documents it was written with, ascending too),
    ``block_start`` (ids before it in the block), ``n_tokens`` and ``ids array<int>``. NULL and empty
    texts have the end id alone; a NULL ``doc_id`` comes first; rows that share one stay side by side.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                ids = [encoder.encode(text or "") + end for text in part.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                at = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), block, np.int32)), pa.array(before + at[:-1]), pa.array(sizes),
                     pa.ListArray.from_arrays(at.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))],
                    ["doc_id", "block", "block_start", "n_tokens", "ids"])
                before += at[-1]

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id bigint, block int, block_start bigint, n_tokens bigint, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """Where each document begins in the whole sequence of ids; reads no ids, only the columns of numbers."""
    files = spark.read.parquet(path)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.groupBy("block").agg(F.sum("n_tokens").alias("n")).select(
        "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    # One row for each block: sent to every task, so that the ids are not shuffled once more.
    return files.join(F.broadcast(blocks), "block").withColumn("start", F.col("_base") + F.col("block_start")).drop("_base", "block_start", "block")


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        at, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(values[i:j]) for i, j in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token files of ``docs`` to the session's shared folder and describe them as read back.

    Returns per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers).
    """
    path = f"{checkpoint_dir(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer)
    return document_starts(docs.sparkSession, path).select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        _checksum, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
