"""Near-duplicate detection over word sets with MinHash locality-sensitive hashing.

Each set's MinHash signature is computed inside its own row (no shuffle): for
``bands * rows`` seeded hash functions, the least hash over the set's words.
Two sets become candidates when all ``rows`` values of some band agree, which
happens with probability ``1 - (1 - s**rows)**bands`` for Jaccard similarity
``s`` (about 0.99 at s = 0.8 with the defaults). Every candidate is then checked
with the exact Jaccard index, so nothing below the threshold is reported.

Identical word sets are collapsed first: the hashing runs once per distinct
set, and the ids sharing a set are paired directly with similarity 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash(words: F.Column, n_hashes: int) -> F.Column:
    """Array of ``n_hashes`` minima of seeded 64-bit hashes over the words."""
    seeds = F.sequence(F.lit(0), F.lit(n_hashes - 1))
    return F.transform(seeds, lambda i: F.array_min(F.transform(words, lambda w: F.xxhash64(w, i))))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.array_intersect(a, b)).cast("double") / F.size(F.array_union(a, b)).cast("double")


def similar_pairs(sets: DataFrame, id_col: str, set_col: str, threshold: float = 0.8,
                  bands: int = 12, rows: int = 5) -> DataFrame:
    """``(id_a, id_b, similarity)`` with ``id_a < id_b`` for sets with Jaccard at least ``threshold``."""
    canon = sets.select(F.col(id_col).alias("id"), F.array_sort(F.col(set_col)).alias("s"))
    keyed = canon.withColumn("set_key", F.sha2(F.array_join(F.col("s"), "\u0001"), 256))
    distinct_sets = keyed.groupBy("set_key").agg(F.first("s").alias("s"))
    sig = distinct_sets.select("set_key", "s", minhash(F.col("s"), bands * rows).alias("mh"))
    banded = sig.select("set_key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("mh"), b * rows + 1, rows)))).alias("band", "bucket"))
    left = banded.select(F.col("set_key").alias("ka"), "band", "bucket")
    right = banded.select(F.col("set_key").alias("kb"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("ka") < F.col("kb")).select("ka", "kb").distinct()
    sa = distinct_sets.select(F.col("set_key").alias("ka"), F.col("s").alias("sa"))
    sb = distinct_sets.select(F.col("set_key").alias("kb"), F.col("s").alias("sb"))
    scored = candidates.join(sa, "ka").join(sb, "kb").select("ka", "kb", jaccard(F.col("sa"), F.col("sb")).alias("sim"))
    close = scored.where(F.col("sim") >= threshold)
    ids_a = keyed.select(F.col("set_key").alias("ka"), F.col("id").alias("x"))
    ids_b = keyed.select(F.col("set_key").alias("kb"), F.col("id").alias("y"))
    across = close.join(ids_a, "ka").join(ids_b, "kb").select("x", "y", "sim")
    same = ids_a.join(ids_b, F.col("ka") == F.col("kb")).where(F.col("x") < F.col("y")).select(
        "x", "y", F.lit(1.0).alias("sim"))
    pairs = across.unionByName(same)
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                        F.col("sim").alias("similarity"))
