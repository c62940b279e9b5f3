"""A quality classifier over document statistics: kernel ridge regression by random features, calibrated."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import PUNCTUATION, shingles, text_blocks, words
from quarry.llm.tables import stored

#: At most about so many labelled rows are used for fitting; with more, a random sample is drawn.
TRAINING_ROWS = 200_000
FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 1e-3
#: Scores are calibrated in so many bins.
SCORE_BINS = 1000
#: Texts with this score or more are predicted to be good.
ACCEPTED = 0.3

_CLASSES = np.stack([
    np.isin(np.arange(256), range(65, 91)),  # upper-case ASCII letters
    np.isin(np.arange(256), range(48, 58)),  # digits
    PUNCTUATION & ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32, 33, 34, 39, 44, 45, 46, 58, 59, 63]),  # symbols
    np.isin(np.arange(256), [33, 34, 39, 44, 45, 46, 58, 59, 63]),  # marks of ordinary prose
    np.arange(256) == 10,
    np.arange(256) >= 192,  # first bytes of other characters
], axis=1)
N_STATISTICS = _CLASSES.shape[1] + 6


def statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text: its length, kinds of characters, word lengths and repetition."""
    out = np.zeros((len(column), N_STATISTICS))
    for row, offsets, data in text_blocks(column):
        n = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        for k, chosen in enumerate(_CLASSES.T):
            total = np.concatenate([[0], np.cumsum(chosen[data])])
            out[row:row + n, k] = np.sqrt(np.diff(total[offsets]) / size)
        found = words(offsets, data)
        counts = np.diff(found.first)
        some = np.maximum(counts, 1)
        runs, first = shingles(found, 3)
        same = np.concatenate([[0], np.cumsum(np.concatenate([[False], found.hash[1:] == found.hash[:-1]]))])[:len(found.hash) + 1]
        length = np.concatenate([[0], np.cumsum(found.end - found.start)])
        k = _CLASSES.shape[1]
        out[row:row + n, k] = np.log1p(counts)
        out[row:row + n, k + 1] = np.diff(length[found.first]) / some
        out[row:row + n, k + 2] = np.diff(same[found.first]) / some
        for i in range(n):
            if counts[i]:
                out[row + i, k + 3] = len(np.unique(found.hash[found.first[i]:found.first[i + 1]])) / counts[i]
                out[row + i, k + 4] = len(np.unique(runs[first[i]:first[i + 1]])) / (first[i + 1] - first[i])
        out[row:row + n, k + 5] = counts == 0
    return out


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        return random_features(np.clip((x - self.mean) / self.scale, -8, 8))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.curve), 0, 1)


def random_features(x: np.ndarray) -> np.ndarray:
    """Random Fourier features, whose dot products approximate a Gaussian kernel, and a constant."""
    fixed = np.random.default_rng(7)
    w = fixed.normal(size=(x.shape[1], FEATURES)) / BANDWIDTH
    z = np.cos(x @ w + fixed.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([z, np.ones((len(x), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.values.to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)[:len(column)] if len(column) else np.zeros((0, N_STATISTICS))


def _summed(rows: DataFrame, partial: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``partial(statistics, labels)`` over the partitions of ``rows``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            total = total + partial(_matrix(b.column(0)), b.column(1).to_numpy(zero_copy_only=False).astype(float))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["i", "row"])

    width = len(partial(np.zeros((0, N_STATISTICS)), np.zeros(0))[0])
    parts = rows.mapInArrow(sums, "i bigint, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    out = np.zeros((0, width))
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    if len(cells):
        out = np.zeros((cells.i.max() + 1, width))
        out[cells.i, cells.j] = cells.v
    return out


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the means ``y`` of ``n`` rows each at ``x``, by pooling violators."""
    pools: list[list[float]] = []
    for i in range(len(x)):
        pools.append([y[i] * n[i], n[i], x[i], x[i]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            top = pools.pop()
            pools[-1] = [pools[-1][0] + top[0], pools[-1][1] + top[1], pools[-1][2], top[3]]
    return (np.array([p[k] for p in pools for k in (2, 3)]), np.array([p[0] / p[1] for p in pools for _ in (2, 3)]))


def fit(rows: DataFrame) -> QualityModel:
    """Fit ``(stats array<double>, quality int)`` rows; the driver gets sums of a fixed size only.

    The normal equations are summed over the partitions and solved once. Without any rows every text
    scores 1, and with labels of one kind every text scores that label.
    """
    moments = _summed(rows, lambda x, y: np.vstack([np.ones(x.shape[1]) * len(x), x.sum(0), (x * x).sum(0)]))
    if not len(moments) or not moments[0, 0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FEATURES + 1), (np.zeros(1), np.ones(1)))
    n, mean = moments[0, 0], moments[1] / moments[0]
    model = QualityModel(mean, np.sqrt(np.maximum(moments[2] / n - mean ** 2, 1e-6)), np.zeros(FEATURES + 1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]])

    normal = _summed(rows, equations)
    model.weights = np.linalg.solve(normal[:, :-1] + RIDGE * n / FEATURES * np.eye(len(normal)), normal[:, -1])

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip(model.raw(x) * SCORE_BINS / 2 + SCORE_BINS / 4, 0, SCORE_BINS - 1).astype(int)
        return np.stack([np.bincount(at, minlength=SCORE_BINS), np.bincount(at, y, SCORE_BINS)], 1).astype(float)

    bins = _summed(rows, binned)
    used = np.flatnonzero(bins[:, 0])
    centres = (used + 0.5 - SCORE_BINS / 4) * 2 / SCORE_BINS
    model.curve = isotonic(centres, bins[used, 1] / bins[used, 0], bins[used, 0])
    return model


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        x = statistics(b.column(1))
        at = np.arange(len(b) + 1, dtype=np.int32) * N_STATISTICS
        yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(at, x.ravel())], ["doc_id", "stats"])


def _held_out(folds: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def describe(docs: DataFrame) -> DataFrame:
    """``(doc_id, stats)`` of every row, written to the shared folder: a hundred bytes for each text."""
    return stored(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id bigint, stats array<double>"), "statistics")


def learn_quality(described: DataFrame, labels: DataFrame, folds: int = 5) -> QualityModel:
    """Fit a model on the labelled rows of :func:`describe` that are not held out, at most ``TRAINING_ROWS``.

    Labels that are NULL or neither 0 nor 1 are ignored; of several for one document the rounded mean counts.
    """
    known = (labels.where(~_held_out(folds) & F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.round(F.avg("quality")).cast("int").alias("quality")))
    rows = stored(described.join(known, "doc_id").select("stats", "quality"), "training")
    n = rows.count()
    return fit((rows.sample(TRAINING_ROWS / n, seed=1) if n > TRAINING_ROWS else rows).coalesce(32))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every text of ``docs`` by how likely ``labels.quality`` would mark it 1.

    Rows whose crc32 of the id as text is divisible by ``folds`` are held out: their labels are never
    read. Scores depend on the text alone. Returns per row ``doc_id``, ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 from a score of 0.3). NULL texts score as empty ones.
    """
    described = describe(docs)
    model = learn_quality(described, labels, folds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(_matrix(b.column(1))))], ["doc_id", "score"])

    return described.mapInArrow(score, "doc_id bigint, score double").select(
        "doc_id", _held_out(folds).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores ``ACCEPTED`` or more, with all their columns; no text is shuffled."""
    model = learn_quality(describe(docs), labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.score(statistics(b.column("text"))) >= ACCEPTED))

    return docs.mapInArrow(good, docs.schema)
