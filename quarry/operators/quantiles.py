"""Exact order statistics per group, without ever holding a whole group in one task.

Equal values are counted first, so repeats cost nothing further. Each group's range of values is cut
into chunks of about equal relative width; the running totals of the chunks tell which one holds the
wanted rank, and only the distinct values of that chunk are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Chunks per factor of e between the least and the greatest value.
CHUNKS = 256
#: More than the size of any double's logarithm, so that chunk numbers grow with the value.
_LARGEST_LOG = 1000


def _chunk(value: Column) -> Column:
    """A number that never falls as ``value`` grows; NULL comes first."""
    size = F.floor(F.least(F.ln(F.abs(value)), F.lit(float(_LARGEST_LOG))) * CHUNKS) + _LARGEST_LOG * CHUNKS
    return F.when(value.isNull(), -3 * _LARGEST_LOG * CHUNKS).when(value == 0, 0).when(value < 0, -size).otherwise(size)


def _at_ranks(df: DataFrame, group: Sequence[str], value: Column, ranks: dict[str, Column]) -> DataFrame:
    """``(*group, <alias>...)``: the value at each 1-based rank, an expression of the group's number of values ``n``."""
    counts = (df.select(F.struct(*group).alias("_group"), value.alias("_v")).groupBy("_group", "_v")
              .agg(F.count("_v").alias("_n")).withColumn("_chunk", _chunk(F.col("_v").cast("double"))))
    whole = Window.partitionBy("_group")
    chunks = counts.groupBy("_group", "_chunk").agg(F.sum("_n").alias("_size")).select(
        "_group", "_chunk", F.sum("_size").over(whole.orderBy("_chunk")).alias("_end"), "_size",
        F.sum("_size").over(whole).alias("n"))
    chunks = chunks.select("*", *[rank.cast("bigint").alias(alias) for alias, rank in ranks.items()])
    wanted = F.col("n") == 0
    for alias in ranks:
        wanted = wanted | F.col(alias).between(F.col("_end") - F.col("_size") + 1, F.col("_end"))
    place = F.sum("_n").over(Window.partitionBy("_group", "_chunk").orderBy("_v")) + F.col("_end") - F.col("_size")
    placed = counts.join(chunks.where(wanted), ["_group", "_chunk"]).withColumn("_place", place)
    picks = [F.max(F.when(F.col(alias).between(F.col("_place") - F.col("_n") + 1, F.col("_place")), F.col("_v"))).alias(alias)
             for alias in ranks]
    return placed.groupBy("_group").agg(*picks).select("_group.*", *ranks)


def exact_median(df: DataFrame, group: Sequence[str], value: str, alias: str) -> DataFrame:
    """``(*group, alias)``: the median of ``value`` (mean of the two middle values for even counts).

    NULL values do not count; a group without others has a NULL median.
    """
    n = F.col("n")
    middle = _at_ranks(df, group, F.col(value).cast("double"), {"_low": F.floor((n + 1) / 2), "_high": F.floor(n / 2) + 1})
    return middle.select(*group, ((F.col("_low") + F.col("_high")) / 2).alias(alias))


def lower_quantile(df: DataFrame, group: Sequence[str], value: str, q: float, alias: str) -> DataFrame:
    """``(*group, alias)``: the smallest ``value`` with at least ``q`` of the group at or below it."""
    rank = F.greatest(F.ceil(F.lit(Decimal(str(q))) * F.col("n")).cast("bigint"), F.lit(1))
    return _at_ranks(df, group, F.col(value), {"_at": rank}).select(*group, F.col("_at").alias(alias))
