"""Exact search for the highest inner products, by histograms of all scores that narrow down each k-th value."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import finite, matrix
from quarry.llm.tables import stored
from quarry.session import checkpoint_dir

#: Components are multiplied by this and rounded down, so that scores are integers.
SCALE = 256
#: Queries that are searched together; they and their histograms are all that a task keeps in memory.
BLOCK = 4096
#: Vectors scored at once.
ROWS = 1024
BINS = 256
HIGHEST = 2 ** 63 - 1
#: A histogram is refined until no more than so many scores reach the bin of the k-th one, or bins hold one value.
ENOUGH = 64


def scaled(x: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)``, exact as doubles."""
    return np.floor(SCALE * x)


def wrapped(x: np.ndarray) -> np.ndarray:
    """Whole doubles of any size as 64-bit integers, modulo 2**64."""
    rest = np.fmod(x, 2.0 ** 64)
    return np.where(rest >= 2.0 ** 63, rest - 2.0 ** 64, np.where(rest < -2.0 ** 63, rest + 2.0 ** 64, rest)).astype(np.int64)


def scores(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``x`` with every row of ``q``, in the fastest type that holds it.

    Products outside 64 bits become the nearest 64-bit integer.
    """
    long_x, long_q = (np.sqrt((v * v).sum(axis=1)) for v in (x, q))
    reach = float(long_x.max() * long_q.max())
    if reach < 2 ** 52:
        kind = np.float32 if reach < 2 ** 23 else np.float64
        return (x.astype(kind) @ q.astype(kind).T).astype(np.int64)
    # Integer sums wrap around, so they are right wherever the product itself fits.
    exact = wrapped(x) @ wrapped(q).T
    if reach < 2 ** 62:
        return exact
    near = x @ q.T
    exact[near >= 2.0 ** 63], exact[near < -2.0 ** 63] = HIGHEST, -HIGHEST - 1
    error = np.outer(long_x, long_q) * (x.shape[1] + 2) * 2.0 ** -52
    for row, query in np.argwhere(np.abs(np.abs(near) - 2.0 ** 63) <= error):
        product = sum(int(a) * int(b) for a, b in zip(x[row], q[query]))
        exact[row, query] = min(max(product, -HIGHEST - 1), HIGHEST)
    return exact


def place(histogram: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the bin that holds the ``need``-th highest value and how many values lie above that bin.

    The bin is -1 where the row holds fewer values.
    """
    down = histogram[:, ::-1].cumsum(axis=1)
    enough = down >= need[:, None]
    at = np.where(enough.any(axis=1), enough.argmax(axis=1), BINS)
    above = np.where(at > 0, np.take_along_axis(down, np.maximum(at - 1, 0)[:, None], axis=1)[:, 0], 0)
    return BINS - 1 - at, above


class Block:
    """Some queries, and for each the range of scores in which its k-th highest one lies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, longest: float):
        order = np.argsort(ids)
        self.ids, self.vectors, self.k = ids[order], scaled(vectors[order]), k
        reach = np.ceil(np.sqrt((self.vectors ** 2).sum(axis=1)) * longest * (1 + 1e-9)).clip(1)
        fits = reach < 2.0 ** 63
        self.high = np.where(fits, np.where(fits, reach, 0).astype(np.int64), HIGHEST)
        self.low, self.width = -self.high - ~fits, self.high // (BINS // 2) + 1
        self.need = np.full(len(ids), k)
        self.open = np.ones(len(ids), bool)

    def scored(self, batches: Iterator[pa.RecordBatch], asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of some vectors, their scores for the queries ``asked``, and which of these are a query with itself."""
        ids, vectors = self.ids[asked], self.vectors[asked]
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                names = part.column(0).to_numpy()
                same = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
                own = np.flatnonzero(ids[same] == names)
                yield names, scores(scaled(matrix(part.column(1))), vectors), np.stack([own, same[own]])

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many of a task's scores lie in each bin of each open query's range.

        Bins below the one with the task's own k-th score are left out: the k-th score of all cannot lie there.
        """
        asked = np.flatnonzero(self.open)
        low, high, width, need = self.low[asked], self.high[asked], self.width[asked], self.need[asked]
        lowest, seen = np.zeros(len(asked), np.int64), np.zeros((len(asked), BINS), np.int64)
        for _, found, own in self.scored(batches, asked):
            inside = (found >= low + lowest * width) & (found <= high)
            inside[own[0], own[1]] = False
            row, query = np.nonzero(inside)
            # Unsigned, as a range can be wider than the highest signed integer.
            bins = ((found[row, query] - low[query]).view(np.uint64) // width[query].view(np.uint64)).astype(np.int64)
            seen += np.bincount(query * BINS + bins, minlength=seen.size).reshape(seen.shape)
            lowest = np.maximum(place(seen, need)[0], 0)
        seen[np.arange(BINS) < lowest[:, None]] = 0
        query, bins = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(bins), pa.array(seen[query, bins])], ["query", "bin", "n"])

    def refine(self, counted: DataFrame) -> None:
        """Narrow each open query's range to the bin that holds its k-th score."""
        total = counted.groupBy("query", "bin").agg(F.sum("n").alias("n")).toPandas()
        seen = np.zeros((len(self.ids), BINS), np.int64)
        seen[total["query"], total["bin"]] = total["n"]
        at, above = place(seen, self.need)
        few = self.open & (at < 0)  # fewer than k candidates: all of them are wanted
        go = self.open & (at >= 0)
        reached = self.k - self.need + above + seen[np.arange(len(at)), np.maximum(at, 0)]
        self.need = np.where(go, self.need - above, self.need)
        self.low = np.where(go, self.low + at * self.width, self.low)
        # The last bin of a range can reach beyond it, to scores that are already counted as higher ones.
        left = (self.high - self.low).view(np.uint64)
        self.high = np.where(go, self.low + np.minimum(left, (self.width - 1).view(np.uint64)).view(np.int64), self.high)
        self.open = go & (self.width > 1) & (reached > max(ENOUGH, self.k))
        self.width = np.where(self.open, -(-self.width // BINS), self.width)
        self.low[few] = -2 ** 63

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's scores that reach the range of the k-th one, at most ``k`` a query: the highest, then the least ids."""
        kept = np.zeros((3, 0), np.int64)  # query, id, score
        for names, found, own in self.scored(batches, np.arange(len(self.ids))):
            reached = found >= self.low
            reached[own[0], own[1]] = False
            row, query = np.nonzero(reached)
            kept = np.hstack([kept, np.stack([query, names[row], found[row, query]])])
            kept = kept[:, np.lexsort([kept[1], ~kept[2], kept[0]])]
            first = np.searchsorted(kept[0], kept[0])
            kept = kept[:, np.arange(kept.shape[1]) - first < self.k]
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], ["query_id", "vec_id", "score"])


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product with each query, without the query's own ``vec_id``.

    Both frames have ``vec_id bigint`` and ``embedding array<float>``; other columns are ignored. Components are
    scaled by 256 and rounded down first. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``, and a query with fewer candidates gets them all. The result is exact.

    Every vector is scored against every query. The first pass counts each query's scores in a histogram of the
    whole possible range, the next ones in the bin that holds the k-th score, until few scores reach that bin; a
    last pass returns those. Vectors stay where they are and are read once a pass for each block of ``BLOCK``
    queries; only such a block, whose size does not depend on the data, is sent to the tasks. A task returns at most
    ``k`` bins or rows a query, however many vectors are equal.

    Vectors that are NULL, empty, hold NULL or non-finite numbers or are of an unusual length take no part, nor do
    rows without ``vec_id``. Of queries with one ``vec_id``, the vector that sorts first is asked; vectors that
    share a ``vec_id`` are candidates of their own. Scores outside 64 bits count as the nearest 64-bit integer.
    """
    spark = vectors.sparkSession
    schema = "query_id bigint, vec_id bigint, score bigint"
    known = finite(vectors).where("vec_id is not null")
    facts = known.agg(F.mode(F.size("embedding"), True).alias("dims"), F.max(
        F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("square")).first()
    asked = (finite(queries).where("vec_id is not null").where(F.size("embedding") == F.lit(facts["dims"]))
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    asked = stored(asked, "queries")
    blocks = -(-asked.count() // BLOCK)
    if not blocks:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    known = known.where(F.size("embedding") == facts["dims"])
    longest = SCALE * facts["square"] ** 0.5 + facts["dims"] ** 0.5
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), "blocks", "block")
    out = f"{checkpoint_dir(spark)}/highest-{uuid.uuid4().hex}"

    def tasks(method: str, block: Block, returns: str) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)
        run: Callable = lambda batches: getattr(shared.value, method)(batches)
        return known.mapInArrow(run, returns)

    for number in range(blocks):
        rows = asked.where(F.col("block") == number).select("vec_id", "embedding").toPandas()
        if not len(rows):
            continue
        block = Block(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float), k, longest)
        while block.open.any():
            block.refine(tasks("count", block, "query bigint, bin bigint, n bigint"))
        tasks("best", block, schema).write.mode("append").parquet(out)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (spark.read.schema(schema).parquet(out).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def highest_products_of_every(vectors: DataFrame, step: int = 50, k: int = 5) -> DataFrame:
    """The highest inner products of each vector whose id is divisible by ``step`` with all others."""
    return highest_products(vectors, vectors.where(F.col("vec_id") % step == 0), k)
