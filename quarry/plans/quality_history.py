"""How the posts constraints fared after each month, kept up to date month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quality import Check
from quarry.operators.quality_state import FIGURES, KEYS, batch_figures, history, key_counts
from quarry.plans.common import month_start
from quarry.plans.quality import posts_check
from quarry.sources.warehouse import Warehouse, read_staged, stage

FIGURES_TABLE, KEYS_TABLE = "posts_quality_figures", "posts_quality_keys"


def add_months(posts: DataFrame, warehouse: Warehouse, check: Check) -> None:
    """Save the figures of the months that came after those saved before.

    Only posts of these months are read, besides the saved key counts. Figures and counts are committed together, so
    a stop in between leaves neither and the next run adds the months once.
    """
    figures = T.StructType.fromDDL(FIGURES)
    keys = T.StructType.fromDDL(KEYS)
    saved = warehouse.exists(FIGURES_TABLE)
    last = warehouse.table(FIGURES_TABLE).agg(F.max("batch")).first()[0] if saved else None
    new = posts if last is None else posts.where(F.col("CreationDate") >= F.add_months(F.lit(last), 1).cast("timestamp_ntz"))
    if new.isEmpty():
        return
    month = month_start(F.col("CreationDate"))
    stage(key_counts(new, month, check), warehouse.run_dir, "month_keys")
    counted = read_staged(warehouse.spark, warehouse.run_dir, "month_keys")
    known = warehouse.table(KEYS_TABLE) if saved else warehouse.spark.createDataFrame([], keys)
    added = batch_figures(new, month, check, counted, known)
    warehouse.commit({FIGURES_TABLE: warehouse.extended(FIGURES_TABLE, added, figures),
                      KEYS_TABLE: warehouse.extended(KEYS_TABLE, counted.drop("batch"), keys)})


def quality_history_by_month(posts: DataFrame, warehouse: Warehouse, min_size: int = 20000) -> DataFrame:
    """One row per month and posts constraint: rows and violations up to that month, and whether it passes.

    A month's rows never change once it is saved. The last month's statuses are those of the whole table.
    """
    check = posts_check(min_size)
    add_months(posts, warehouse, check)
    saved = warehouse.table(FIGURES_TABLE) if warehouse.exists(FIGURES_TABLE) else warehouse.spark.createDataFrame([], FIGURES)
    return history(saved, check).select(F.col("batch").alias("month"), "constraint", "rows", "violations", "constraint_status")
