"""Loading dumps that hold bad rows: those are set aside with the rules they break, the rest goes to the gated load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quality import Check
from quarry.operators.quality_state import broken_rules
from quarry.plans.load import LoadRejected, run_full_load
from quarry.plans.quality import posts_check, tags_check
from quarry.sources.warehouse import Warehouse, read_staged, stage


def judged(df: DataFrame, check: Check, key: str, best: list[Column]) -> DataFrame:
    """``df`` with ``broken``, the labels of the rules that each row breaks.

    Of the rows with one ``key`` that break no rule on single values, the first in the order ``best`` is sound; the others
    break its uniqueness.
    """
    alone = df.withColumn("broken", broken_rules(check))
    sound = F.size("broken") == 0
    place = F.row_number().over(Window.partitionBy(key, sound).orderBy(*best))
    return alone.withColumn("_place", place).withColumn(
        "broken", F.when(sound & (F.col("_place") > 1), F.array(F.lit(f"Unique({key})"))).otherwise(F.col("broken"))).drop("_place")


def load_with_quarantine(posts: DataFrame, tags: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Set bad rows aside and load the rest; one row per table, Id and broken rule with the number of rows.

    The tables ``posts_quarantine`` and ``tags_quarantine`` hold the rows set aside, whole, with the labels of the rules.
    They are replaced by every run. The load of the other rows can still be refused by rules on whole tables; its
    results are then in ``check_results`` and nothing is published.
    """
    spark, root = warehouse.spark, f"{warehouse.run_dir}/passed_on"
    newest = [F.desc_nulls_last("LastActivityDate"), F.desc_nulls_last("Score")]
    reports, sound = [], {}
    for name, df, check, key, best in (("posts", posts, posts_check(), "Id", newest), ("tags", tags, tags_check(), "TagName", [F.col("Id")])):
        stage(judged(df, check, key, best), root, f"{name}_judged")
        rows = read_staged(spark, root, f"{name}_judged")
        aside = warehouse.replace(f"{name}_quarantine", rows.where(F.size("broken") > 0))
        reports.append(aside.select(F.lit(name).alias("table_name"), "Id", F.explode("broken").alias("constraint"))
                       .groupBy("table_name", "Id", "constraint").agg(F.count(F.lit(1)).alias("rows")))
        stage(rows.where(F.size("broken") == 0).drop("broken"), root, name)
        sound[name] = read_staged(spark, root, name)
    try:
        run_full_load(sound["posts"], sound["tags"], warehouse)
    except LoadRejected:
        pass  # the gate's results are recorded; the rows set aside are reported all the same
    return reduce(DataFrame.unionByName, reports)
