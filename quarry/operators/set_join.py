"""Exact similarity join of word sets: every pair whose Jaccard index reaches a share, and no other.

Two sets can only be that similar if they share several of their rarest words, so each set is looked up by the
combinations of three words that a short prefix of its words holds, rarest first. One shared word is common to ever more
sets as a collection grows; three are not, unless the sets are alike. The size of the smaller set is part of the key,
because sizes too far apart rule a pair out. The pairs found are compared in full. Unlike hashing, this never misses a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored

#: Words that two sets must share to be compared, and the size from which one must do, since long sets have many combinations.
TOGETHER, LONG = 3, 64


def _up(numerator: Column, denominator: int) -> Column:
    """``numerator / denominator`` rounded up, in whole numbers."""
    return F.floor((numerator + (denominator - 1)) / denominator)


def distinct_sets(sets: DataFrame, id_col: str, set_col: str) -> DataFrame:
    """``(id, words, least)`` with sorted words; ``least`` is the smallest id that has the same set."""
    rows = sets.select(F.col(id_col).alias("id"), F.array_sort(set_col).alias("words"))
    return rows.join(rows.groupBy("words").agg(F.min("id").alias("least")), "words")


def _combinations(words: Column, count: int) -> Column:
    """A hash of each choice of ``count`` of the words, in their order."""
    if count == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    return F.flatten(F.transform(words, lambda word, at: F.transform(
        _combinations(F.slice(words, F.lit(1), at), count - 1), lambda before: F.xxhash64(before, word))))


def _may_be_similar(sets: DataFrame, most: int, least: int) -> DataFrame:
    """Distinct pairs ``(src, dst)`` of ``(id, size, words)``, words rarest first, among them all that are similar enough."""
    def keys(sides: DataFrame) -> DataFrame:
        # The combinations that a set has in common with every similar one, if the smaller of the two has ``smaller`` words.
        common = _up((F.col("smaller") + F.col("size")) * least, most + least)
        together = F.when(F.col("smaller") > LONG, 1).otherwise(F.least(_up(F.col("smaller") * 2 * least, most + least), F.lit(TOGETHER)))
        first = F.slice("words", F.lit(1), (F.col("size") - common + F.col("together")).cast("int"))
        chosen = F.when(F.col("together") == 1, _combinations(F.col("first"), 1))
        for count in range(2, TOGETHER + 1):
            chosen = chosen.when(F.col("together") == count, _combinations(F.col("first"), count))
        return sides.withColumn("together", together).withColumn("first", first).select("id", "size", "smaller", F.explode(chosen).alias("key"))

    smaller = keys(sets.withColumn("smaller", F.col("size"))).select("key", "smaller", F.col("id").alias("src"))
    larger = keys(sets.withColumn("smaller", F.explode(F.sequence(_up(F.col("size") * least, most), F.col("size"))))).select(
        "key", "smaller", F.col("id").alias("dst"), "size")
    # There are many keys for each set, which the size of the stored sets does not show, so they are never sent to every task.
    return (smaller.join(larger.hint("merge"), ["key", "smaller"]).where((F.col("smaller") < F.col("size")) | (F.col("src") < F.col("dst")))
            .select("src", "dst").distinct())


def similar_sets(sets: DataFrame, id_col: str, set_col: str, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``(src, dst)`` links that connect exactly the sets whose Jaccard index is at least ``share``, as a fraction.

    ``set_col`` holds distinct words; empty and NULL sets link with nothing. Equal sets are linked through the least
    id among them, so copies cost one link each; different sets are linked pair by pair, by their least ids.
    """
    most, least = share[1], share[0]
    known = stored(distinct_sets(sets.where(F.size(set_col) > 0), id_col, set_col), "sets")
    own = known.where("id = least").select("id", F.explode("words").alias("word"))
    counts = own.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = stored(own.join(counts, "word").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "word")))["word"].alias("words"))
                     .withColumn("size", F.size("words").cast("bigint")), "sets")
    pairs = _may_be_similar(ordered, most, least)
    both = F.size("a") + F.size("b")
    different = (pairs.join(ordered.select(F.col("id").alias("src"), F.col("words").alias("a")), "src")
                 .join(ordered.select(F.col("id").alias("dst"), F.col("words").alias("b")), "dst")
                 .where(F.size(F.array_intersect("a", "b")) * (most + least) >= both * least).select("src", "dst"))
    return different.unionByName(known.where("id <> least").select(F.col("id").alias("src"), F.col("least").alias("dst")))
