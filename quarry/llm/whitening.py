"""Whitening of vectors by principal components that come from an exact characteristic polynomial."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import finite, matrix
from quarry.llm.polynomials import FRACTION, coefficient_bound, combined, eigenvectors, largest_roots, polynomial_modulo, primes
from quarry.llm.tables import stored

#: Entries are multiplied by this and rounded down, so that sums over all vectors are exact.
SCALE = 1024
#: Entries up to this size are multiplied as doubles, which is exact for ``ROWS`` of them at once.
TAME, ROWS = 2 ** 20, 4096
LIMB = 32


def whole(x: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * x)


def moments(x: np.ndarray) -> np.ndarray:
    """Exact sums of the columns (first row) and of the products of every two columns, as Python integers."""
    x = np.hstack([np.ones((len(x), 1)), x])
    tame = np.abs(x).max(axis=1) < TAME
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), ROWS):
        part = x[at:at + ROWS][tame[at:at + ROWS]]
        total += (part.T @ part).astype(np.int64).astype(object)
    for row in x[~tame]:
        values = np.array([int(v) for v in row], object)
        total += np.multiply.outer(values, values)
    return total


def _limbs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's moments, cut into digits of 32 bits that Spark can add up without overflow."""
    total = reduce(np.add, (moments(whole(matrix(b.column(1)))) for b in batches if len(b)), np.zeros((1, 1), object))
    rows = []
    for cell, value in enumerate(total.ravel().tolist()):
        sign, value, limb = (-1 if value < 0 else 1), abs(value), 0
        while value:
            rows.append((cell, limb, sign * (value & (1 << LIMB) - 1)))
            value, limb = value >> LIMB, limb + 1
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["cell", "limb", "value"])


def scatter(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors n, the sums S of their columns, and the sum of ``(n x - S)(n x - S)'`` divided by n."""
    total = np.zeros((dims + 1) ** 2, object)
    for r in vectors.mapInArrow(_limbs, "cell bigint, limb bigint, value bigint").groupBy("cell", "limb").agg(F.sum("value").alias("value")).collect():
        total[r["cell"]] += r["value"] << LIMB * r["limb"]
    total = total.reshape(dims + 1, dims + 1)
    n, sums = total[0, 0], total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.multiply.outer(sums, sums)


def characteristic_polynomial(spark, scattered: np.ndarray) -> list[int]:
    """Its coefficients, highest power first, computed modulo many primes by as many tasks."""
    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(scattered, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "residues"])

    moduli = primes(2 * coefficient_bound(scattered))
    wanted = spark.createDataFrame([(p,) for p in moduli], "prime bigint")
    return combined((r["prime"], r["residues"]) for r in wanted.mapInArrow(residues, "prime bigint, residues array<bigint>").collect())


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's coordinates along the principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding array<float>``; other columns are ignored. Entries are scaled by 1024
    and rounded down. Returns per vector ``vec_id``, ``n`` (the vectors), ``deviation decimal(38,0)`` (the sum over
    the dimensions of (n x - S)**2, S being the column's sum; NULL beyond 38 digits), ``whitened array<double>``
    with a value for each component by falling eigenvalue, and ``explained array<double>``, their shares of the variance.

    Sums and products over all vectors are exact integers. The characteristic polynomial of their scatter matrix
    is computed modulo primes, joined by Chinese remaindering; its largest roots are isolated exactly, and the
    components are found by inverse iteration with 80 digits. The driver holds nothing larger than that matrix.

    Vectors that are NULL, empty, hold NULL or non-finite entries or are of an unusual length take no part.
    Directions without variance are no components, so equal vectors, or a single one, get empty arrays. Rows that
    share a ``vec_id`` each count.
    """
    spark = vectors.sparkSession
    schema = "vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>"
    known = finite(vectors)
    dims = known.agg(F.mode(F.size("embedding"), True)).first()[0]
    if dims is None:
        return spark.createDataFrame([], schema)
    known = known.where(F.size("embedding") == dims)
    n, sums, scattered = scatter(known, dims)
    roots = largest_roots(characteristic_polynomial(spark, scattered), components) if scattered.any() else []
    axes = eigenvectors(scattered, roots)
    spread = np.array([(r / (1 << FRACTION)) ** 0.5 / n for r in roots])
    explained = [r / (int(np.trace(scattered)) << FRACTION) for r in roots]
    mean = np.array([s / n for s in sums])
    size = max(map(abs, sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole(matrix(batch.column(1)))
            short = (n * float(np.abs(x).max(initial=0)) + size) ** 2 * dims < 2 ** 62
            exact = x.astype(np.int64) if short else np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
            away = ((n * exact - sums.astype(exact.dtype)) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n] * len(x), pa.int64()),
                 pa.array([a if a < 10 ** 38 else None for a in map(int, away)], pa.decimal128(38, 0)),
                 pa.array(list((x - mean) @ axes.T / spread), pa.list_(pa.float64())),
                 pa.array([explained] * len(x), pa.list_(pa.float64()))],
                ["vec_id", "n", "deviation", "whitened", "explained"])

    return known.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """By how much the covariance of the ``whitened`` coordinates differs from the identity at most."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0] if pairs else 0.0


def whitening_report(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation bigint`` (NULL if it
    does not fit), ``whitened``, ``explained`` and ``identity_error``, the same for all rows. See :func:`whiten`."""
    found = stored(whiten(vectors, components), "whitened")
    first = found.select(F.size("whitened")).first()
    error = identity_error(found, first[0] if first else 0)
    return found.select("vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "explained",
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))
