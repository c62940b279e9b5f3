"""Approximate summaries: frequent items, and a deterministic stratified sample.

Frequent items use the Misra-Gries summary (Misra and Gries, 1982), which is
mergeable (Agarwal et al., *Mergeable Summaries*, PODS 2012): every partition
summarises its own rows in one pass into at most ``capacity`` counters, each
an undercount by at most ``rows / (capacity + 1)``; the partition summaries are
then summed per item, so only ``partitions x capacity`` rows are shuffled and
the total undercount stays below ``N / (capacity + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SUMMARY_SCHEMA = "item string, count bigint, rows bigint"


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        rows = 0
        for batch in batches:
            items = batch["item"]
            rows += len(items)
            for item, c in items.value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > 4 * capacity:
                counts = _shrink(counts, capacity)
        counts = _shrink(counts, capacity)
        out = pd.DataFrame({"item": list(counts), "count": list(counts.values()), "rows": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "rows": [rows]})], ignore_index=True)

    return summarise


def _shrink(counts: dict[str, int], capacity: int) -> dict[str, int]:
    """Subtract the (capacity+1)-th largest count from all counters and drop the non-positive ones."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def heavy_hitters(items: DataFrame, item_col: str, min_share: float, capacity: int = 2000) -> DataFrame:
    """Items whose share of rows may reach ``min_share``, with their estimated counts.

    Every item with true share at least ``min_share`` is returned; estimates
    undercount by at most ``N / (capacity + 1)``, and items are reported only
    when the estimate reaches ``min_share * N - N / (capacity + 1)``. Returns
    ``(item, approx_count, total)``.
    """
    summaries = items.select(F.col(item_col).cast("string").alias("item")).mapInPandas(
        _misra_gries(capacity), SUMMARY_SCHEMA)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("approx_count"), F.sum("rows").alias("_rows"))
    total = merged.where(F.col("item").isNull()).select(F.sum("_rows")).scalar()
    threshold = F.lit(min_share) * total - total / F.lit(capacity + 1.0)
    found = merged.where(F.col("item").isNotNull() & (F.col("approx_count") >= threshold))
    return found.select("item", "approx_count", total.cast("bigint").alias("total"))


def uniform_hash(key: Column, seed: int = 0) -> Column:
    """A deterministic value in [0, 1) per key, the same on every run and retry."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, strata: list[str], key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Keep each row with probability ``fraction`` independently; every stratum keeps at least one row.

    Draws come from a hash of ``key``, so the sample is reproducible and survives
    task retries. A stratum whose draws all miss keeps its row with the smallest
    draw. Adds ``stratum_size`` and ``weight = stratum_size / kept``.
    """
    u = uniform_hash(F.col(key), seed)
    drawn = df.withColumn("_u", u).withColumn("_hit", F.col("_u") < fraction)
    per = drawn.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_size"),
                                     F.count_if("_hit").alias("_hits"), F.min("_u").alias("_min_u"))
    joined = drawn.join(per, strata)
    kept = joined.where(F.col("_hit") | ((F.col("_hits") == 0) & (F.col("_u") == F.col("_min_u"))))
    n_kept = F.greatest(F.col("_hits"), F.lit(1))
    return kept.withColumn("weight", F.col("stratum_size") / n_kept).drop("_u", "_hit", "_hits", "_min_u")
