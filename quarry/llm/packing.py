"""Packing documents, in order, into training sequences of a fixed length."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import WordEncoder, word_encoder

#: What a cut costs, in padding tokens: at a document's end, at a sentence's end, anywhere else.
AT_DOCUMENT, AT_SENTENCE, ELSEWHERE = 0, 4, 12
#: Where no sentence ends for so many tokens, a cut is allowed all the same.
LONGEST_STEP = 16
#: Documents are packed as soon as so many tokens have come together; the unfilled rest goes on.
BLOCK_TOKENS = 1 << 20

SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def sentence_ends(encoder: WordEncoder) -> np.ndarray:
    """Which ids of the vocabulary end a sentence: punctuation with a full stop, question or exclamation mark."""
    ids = encoder.tokenizer.get_vocab()
    ends = np.zeros(max(ids.values()) + 1, bool)
    for token, i in ids.items():
        mark = token.removesuffix("</w>")
        ends[i] = token != mark and any(c in ".?!" for c in mark) and not any(c.isalnum() for c in mark)
    return ends


def cut_points(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which the stream may be cut, from 0 on, and the penalty of each."""
    stops = np.flatnonzero(ends[ids]) + 1
    at = np.union1d(np.concatenate([[0], stops]), document_ends)
    gaps = np.diff(at)
    more = (gaps - 1) // LONGEST_STEP
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    between = np.repeat(at[:-1], more) + nth * LONGEST_STEP
    penalty = np.full(len(ids) + 1, ELSEWHERE, np.int64)
    penalty[stops] = AT_SENTENCE
    penalty[document_ends] = AT_DOCUMENT
    at = np.union1d(at, between)
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """The cuts, in order, that split the stream into windows of at most ``size`` at the least total cost.

    A window from i to j costs its padding, ``size - (j - i)``, and the penalty of j. The least
    ``cost(i) + i`` among the starts still in reach stands first in a monotone queue, so each point
    is looked at in constant time.
    """
    places, costs = at.tolist(), penalty.tolist()
    back = [0] * len(places)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])
    for n in range(1, len(places)):
        here = places[n]
        while queue[0][1] < here - size:
            queue.popleft()
        least, _, back[n] = queue[0]
        value = least + size + costs[n]  # cost(n) + here, as size - here and + here cancel out
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, n))
    n, cuts = len(places) - 1, []
    while n:
        cuts.append(places[n])
        n = back[n]
    return cuts[::-1]


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every token of ``docs`` into sequences of at most ``size`` tokens (a power of two), in order.

    Each document's ids are followed by ``end_id``; NULL and empty texts have that id alone. Each task
    packs the documents of its partition as one stream and cuts it where padding and penalties are least.
    What is left at a partition's end is cut into lengths that are powers of two, which need no padding.

    Returns a row per piece of a document in a sequence: ``doc_id``, ``start`` (the document's ids before
    it), ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and ``ids`` (little-endian
    unsigned 32-bit integers). Repeated rows are packed each on its own.
    """
    end = end_id.to_bytes(4, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        ends = sentence_ends(encoder)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # (doc_id, start, doc_tokens, ids) in order
        tokens = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal waiting, tokens, sequence
            stream = b"".join([w[3] for w in waiting])
            stops = np.cumsum([len(w[3]) // 4 for w in waiting])
            cuts = best_cuts(*cut_points(np.frombuffer(stream, "<u4"), stops, ends), size)
            cuts = [0, *cuts[:-1]]  # the last window may still grow
            if last:
                while cuts[-1] < tokens:
                    cuts.append(cuts[-1] + (1 << (tokens - cuts[-1]).bit_length() - 1))
            rows, rest = [], []
            bounds = np.unique(np.concatenate([cuts, [0], stops])).tolist()
            which = np.searchsorted(stops, bounds[:-1], "right").tolist()
            window = np.searchsorted(cuts, bounds[:-1], "right").tolist()
            for i, j, k, w in zip(bounds, bounds[1:], which, window):
                doc_id, start, doc_tokens, ids = waiting[k]
                begin = int(stops[k]) - len(ids) // 4
                piece = (doc_id, start + i - begin, doc_tokens, stream[4 * i:4 * j])
                if w < len(cuts):
                    rows.append((*piece[:3], sequence + w - 1, i - cuts[w - 1], piece[3]))
                else:
                    rest.append(piece)
            waiting, tokens, sequence = rest, sum(len(w[3]) // 4 for w in rest), sequence + len(cuts) - 1
            columns = list(zip(*rows)) or [[]] * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())],
                ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                waiting.append((doc_id, 0, len(ids) // 4, ids))
                tokens += len(ids) // 4
                if tokens >= BLOCK_TOKENS:
                    yield packed(last=False)
        if waiting:
            yield packed(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack_partition, SCHEMA)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of :func:`pack` with their length and checksum in place of their ids."""
    return pack(docs, tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
