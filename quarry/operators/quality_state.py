"""Checks over a table that grows by batches, from saved figures instead of the earlier rows.

Every constraint of a :class:`~quarry.operators.quality.Check` is judged by two numbers, rows and violations. For
most rules they add up over batches. For ``unique`` the saved state also holds how many rows carry each key, so that
a batch whose keys occurred before is charged for the earlier rows as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quality import FAILURE, SUCCESS, Check, Constraint

FIGURES = "batch date, constraint string, rows bigint, violations bigint"
KEYS = "constraint string, key string, rows bigint"


def violates(c: Constraint) -> Column:
    """Whether a row breaks a rule that looks at one row at a time."""
    if c.kind == "size":
        return F.lit(False)
    column = F.col(c.column)
    return {"complete": column.isNull(), "completeness": column.isNull(), "non_negative": F.coalesce(column < 0, F.lit(False)),
            "contained_in": column.isNotNull() & ~column.cast("string").isin(*c.values)}[c.kind]


def broken_rules(check: Check) -> Column:
    """Labels of the constraints on single values that a row breaks."""
    rules = [c for c in check.constraints if c.kind in ("complete", "non_negative", "contained_in") and c.minimum is None]
    return F.array_compact(F.array(*[F.when(violates(c), c.label) for c in rules]))


def key_counts(df: DataFrame, batch: Column, check: Check) -> DataFrame:
    """``(batch, constraint, key, rows)``: how often each non-NULL value of a unique column occurs in a batch."""
    keys = [F.struct(F.lit(c.label).alias("constraint"), F.col(c.column).cast("string").alias("key"))
            for c in check.constraints if c.kind == "unique"]
    if not keys:
        return df.sparkSession.createDataFrame([], f"batch date, {KEYS}")
    return (df.select(batch.alias("batch"), F.inline(F.array(*keys))).where("key is not null")
            .groupBy("batch", "constraint", "key").agg(F.count(F.lit(1)).alias("rows")))


def batch_figures(df: DataFrame, batch: Column, check: Check, counted: DataFrame, known: DataFrame) -> DataFrame:
    """Rows and violations that each new batch adds, as ``(batch, constraint, rows, violations)``.

    ``counted`` are the :func:`key_counts` of the new batches and ``known`` those saved from all earlier ones. A key's
    rows count as violations from the batch on in which it occurs for the second time.
    """
    simple = [c for c in check.constraints if c.kind != "unique"]
    figures = F.array(*[F.struct(F.lit(c.label).alias("constraint"), F.count_if(violates(c)).alias("violations")) for c in simple],
                      *[F.struct(F.lit(c.label).alias("constraint"), F.lit(0).cast("bigint").alias("violations"))
                        for c in check.constraints if c.kind == "unique"])
    added = df.groupBy(batch.alias("batch")).agg(F.count(F.lit(1)).alias("rows"), figures.alias("f")).select("batch", "rows", F.inline("f"))
    key = ["constraint", "key"]
    earlier = known.join(counted.select(key).distinct(), key, "left_semi").groupBy(key).agg(F.sum("rows").alias("saved"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy(key).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shared = lambda n: F.when(n > 1, n).otherwise(0)
    place = counted.withColumn("before", before).join(earlier, key, "left").withColumn("before", F.col("before") + F.coalesce("saved", F.lit(0)))
    repeated = place.groupBy("batch", "constraint").agg(
        F.sum(shared(F.col("before") + F.col("rows")) - shared(F.col("before"))).alias("repeated"))
    return added.join(repeated, ["batch", "constraint"], "left").select(
        "batch", "constraint", "rows", (F.col("violations") + F.coalesce("repeated", F.lit(0))).alias("violations"))


def history(figures: DataFrame, check: Check) -> DataFrame:
    """After each batch, the rows so far, those that break each constraint, and whether it passes.

    Returns ``(batch, constraint, rows, violations, constraint_status)`` from the saved :func:`batch_figures`.
    """
    so_far = Window.partitionBy("constraint").orderBy("batch")
    total = figures.select("batch", "constraint", F.sum("rows").over(so_far).alias("rows"), F.sum("violations").over(so_far).alias("violations"))
    rows, violations = F.col("rows"), F.col("violations")
    passed = F.lit(False)
    for c in check.constraints:
        if c.kind == "size":
            rule = rows >= c.minimum
        elif c.minimum is not None:
            rule = F.try_divide((rows - violations).cast("double"), rows.cast("double")) >= float(c.minimum)
        else:
            rule = violations == 0
        passed = F.when(F.col("constraint") == c.label, rule).otherwise(passed)
    return total.withColumn("constraint_status", F.when(passed, SUCCESS).otherwise(FAILURE))
