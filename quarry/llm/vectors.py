"""Nearest neighbours by multi-index hashing: learned binary codes, pigeonhole probing, exact reranking."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The codes and the search radius are learned from about so many vectors; every vector is indexed.
SAMPLE = 20_000
#: Bits of a code, a multiple of 64 made by as many rotations as needed, and of each indexed substring.
BITS, PART = 256, 8
#: The share of true neighbours in the sample that the radius must reach.
REACH = 0.98
INDEX_ROWS, QUERY_ROWS = 16_384, 2_048

_POPULATION = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class CodeBook:
    """A centre, rotations whose signs are the bits of a code, and a search radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((unit(x) - self.centre) @ self.rotation > 0, axis=1)


def learn(sample: np.ndarray, k: int) -> CodeBook:
    """Learn rotations that lose least when each coordinate is cut to its sign, and the radius for ``k`` neighbours."""
    x = unit(sample)
    centre, dims = x.mean(axis=0), x.shape[1]
    random = np.random.default_rng(11)
    rotations = []
    for _ in range(-(-BITS // dims)):
        r = np.linalg.qr(random.normal(size=(dims, dims)))[0]
        for _ in range(15):
            u, _, v = np.linalg.svd((x - centre).T @ np.sign((x - centre) @ r))
            r = u @ v
        rotations.append(r)
    book = CodeBook(centre, np.hstack(rotations)[:, :BITS])
    queries = x[:: max(1, len(x) // 500)]
    near = np.argsort(-(queries @ x.T), axis=1, kind="stable")[:, 1:k + 1]
    codes = book.encode(x)
    apart = np.bitwise_count(book.encode(queries)[:, None, :] ^ codes[near]).sum(axis=2, dtype=np.int64)
    book.radius = int(np.quantile(apart, REACH)) if apart.size else BITS
    return book


def distance(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """In how many bits each code differs from the query's."""
    return np.bitwise_count(codes.view(np.uint64) ^ query.view(np.uint64)).sum(axis=1, dtype=np.int64)


def within(codes: np.ndarray, query: np.ndarray, radius: int, least: int) -> np.ndarray:
    """Rows of ``codes`` within ``radius`` bits of ``query``, or the ``least`` closest if there are fewer.

    Pigeonhole: of two codes at most r bits apart, one of the m substrings differs in at most r // m bits.
    All substrings are scanned, and only rows with one that close to the query's are compared in full.
    """
    parts = codes.shape[1]
    close = _POPULATION[query] <= radius // parts
    probed = np.zeros(len(codes), bool)
    for part in range(parts):
        probed |= close[part][codes[:, part]]
        if probed.all():
            break
    rows = np.flatnonzero(probed)
    apart = distance(codes[rows], query)
    found = rows[apart <= radius]
    if len(found) < least:
        apart = distance(codes, query)
        found = np.argsort(apart, kind="stable")[:least]
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, without the query's own ``vec_id``.

    Both frames have ``vec_id bigint`` and ``embedding array<float>``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller ``vec_id``. Vectors that are
    NULL, zero, hold NULL or non-finite numbers or are of an unusual length take no part, nor do NULL ids.

    Index and queries are cut into blocks of bounded size. Each pair of blocks is searched in a task of its own,
    so neither a common direction nor many copies of a vector gather anywhere; a block returns ``k`` rows a query.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = lambda df: df.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda x: x != 0))
    known, asked = usable(vectors), usable(queries)
    facts = known.agg(F.count(F.lit(1)).alias("n"), F.mode(F.size("embedding")).alias("dims")).first()
    if not facts["n"]:
        return empty
    known, asked = (df.where(F.size("embedding") == facts["dims"]) for df in (known, asked))
    sample = known.sample(min(1.0, SAMPLE / facts["n"]), seed=3).select("embedding").toPandas()
    if not len(sample):
        sample = known.limit(SAMPLE).select("embedding").toPandas()
    book = learn(np.stack(sample["embedding"]).astype(float), k)
    lanes = -(-facts["n"] // INDEX_ROWS)
    packs = max(1, -(-asked.count() // QUERY_ROWS))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def search(index: pa.Table, wanted: pa.Table) -> pa.Table:
        def read(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = t["embedding"].combine_chunks()
            flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
            return t["vec_id"].to_numpy(), flat.to_numpy(zero_copy_only=False).reshape(len(t), -1).astype(float)

        out: list[list] = [[], [], []]
        if len(index) and len(wanted):
            (ids, x), (names, q) = read(index), read(wanted)
            codes, own = book.encode(x), book.encode(q)
            length = np.sqrt((x * x).sum(axis=1))
            for name, v, code in zip(names, q, own):
                rows = within(codes, code, book.radius, k + 1)
                rows = rows[ids[rows] != name]
                score = (x[rows] * v).sum(axis=1) / (length[rows] * np.sqrt((v * v).sum()))
                best = np.lexsort([ids[rows], -score])[:k]
                for column, values in zip(out, (np.full(len(best), name), ids[rows][best], score[best])):
                    column.append(values)
        ids_, others, scores = (np.concatenate(c) if c else np.zeros(0) for c in out)
        return pa.table({"query_id": pa.array(ids_.astype(np.int64)), "vec_id": pa.array(others.astype(np.int64)), "score": pa.array(scores.astype(float))})

    found = (known.select("*", block(lanes).alias("lane"), everywhere(packs).alias("pack")).groupBy("lane", "pack")
             .cogroup(asked.select("*", block(packs).alias("pack"), everywhere(lanes).alias("lane")).groupBy("lane", "pack"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every(vectors: DataFrame, step: int = 50, k: int = 5) -> DataFrame:
    """The nearest neighbours of each vector whose id is divisible by ``step``, among all others."""
    return nearest(vectors, vectors.where(F.col("vec_id") % step == 0), k)
