"""Running numbers within a group, computed in bounded chunks.

A window partitioned by the group alone sends a whole group to one task; a
single prolific author can hold a tenth of all rows. Here each group is cut into
chunks (for example the author's days): rows are numbered and summed inside
their chunk, chunk totals become per-chunk offsets through a window over the
group's chunks (one row per chunk, so bounded by the number of chunks, not rows),
and offsets are added back with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_in_group(df: DataFrame, group: str, chunk: Column, order: list[str], value: str,
                     last_of: str) -> DataFrame:
    """Add ``seq`` (1-based place in ``order`` within ``group``), ``running`` (sum of
    ``value`` up to the row) and ``prev`` (``last_of`` of the previous row, NULL for
    the first) to ``df``.

    ``chunk`` must be monotone in ``order`` within a group (a coarser key of the
    first ordering column), so every chunk is a contiguous run of the order.
    """
    # One exchange by (group, chunk) feeds both the in-chunk window and the chunk totals, so the
    # input is computed once (Spark reuses the exchange) and a hot group still spreads over chunks.
    with_chunk = df.withColumn("_chunk", chunk).repartition(group, "_chunk")
    w = Window.partitionBy(group, "_chunk").orderBy(*order)
    local = with_chunk.select(
        "*", F.row_number().over(w).alias("_rn"),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_rs"),
        F.lag(last_of).over(w).alias("_prev"))
    totals = with_chunk.groupBy(group, "_chunk").agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_sum"), F.max(last_of).alias("_last"))
    wc = Window.partitionBy(group).orderBy("_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        group, "_chunk",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.lag("_last").over(wc).alias("_prev_chunk_last"))
    joined = local.join(offsets, [group, "_chunk"])
    out = joined.select(
        *df.columns,
        (F.col("_rn") + F.col("_cnt_before")).alias("seq"),
        (F.col("_rs") + F.col("_sum_before")).alias("running"),
        F.coalesce(F.col("_prev"), F.col("_prev_chunk_last")).alias("prev"))
    return out


def prior_max_in_group(df: DataFrame, group: str, chunk: Column, order: list[str], value: str) -> DataFrame:
    """Add ``prior``: the greatest ``value`` among the group's earlier rows in ``order`` (NULL if none).

    Chunked like :func:`running_in_group`: a window inside each chunk, chunk maxima
    carried forward by a window over the group's chunks, combined with ``greatest``.
    """
    with_chunk = df.withColumn("_chunk", chunk).repartition(group, "_chunk")
    w = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_chunk.withColumn("_local", F.max(value).over(w))
    maxima = with_chunk.groupBy(group, "_chunk").agg(F.max(value).alias("_cmax"))
    wc = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select(group, "_chunk", F.max("_cmax").over(wc).alias("_carried"))
    joined = local.join(carried, [group, "_chunk"])
    return joined.select(*df.columns, F.greatest("_local", "_carried").alias("prior"))


def earlier_totals(df: DataFrame, group: str, chunk: Column, order: str, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the group's rows with a strictly smaller ``order``.

    Rows are first summed by ``(group, order)``, so those of the same time do not count for each other and one row is
    left for all of them. Chunked like :func:`running_in_group`.
    """
    moments = df.groupBy(group, order).agg(*[F.sum(v).alias(v) for v in values]).withColumn("_chunk", chunk)
    inside = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = moments.groupBy(group, "_chunk").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(group, "_chunk", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    return moments.select(group, order, "_chunk", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(v) for v in values]).join(
        carried, [group, "_chunk"]).select(group, order, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
