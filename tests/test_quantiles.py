"""Exact order statistics equal Spark's own exact aggregates, also for a dominant group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_median, lower_quantile


def _data(spark):
    rng = random.Random(9)
    rows = [("hot", float(rng.randint(-500, 50000)) / 7) for _ in range(30000)]
    rows += [(f"g{i % 40}", float(rng.randint(0, 300))) for i in range(2000)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("nulls", None), ("nulls", 3.0), ("none", None)]
    return spark.createDataFrame(rows, "g string, v double")


def _as_dict(df, alias):
    return {r["g"]: r[alias] for r in df.collect()}


def test_median_equals_the_builtin_aggregate(spark):
    df = _data(spark)
    assert _as_dict(exact_median(df, ["g"], "v", "m"), "m") == _as_dict(df.groupBy("g").agg(F.median("v").alias("m")), "m")


def test_lower_quantile_equals_the_builtin_aggregate(spark):
    df = _data(spark)
    for q in (0.01, 0.25, 0.9, 1.0):
        builtin = df.groupBy("g").agg(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY v)").alias("p"))
        assert _as_dict(lower_quantile(df, ["g"], "v", q, "p"), "p") == _as_dict(builtin, "p"), q


def test_groups_of_nulls_null_groups_and_an_empty_table(spark):
    df = spark.createDataFrame([("a", None), (None, 1), (None, 2), ("b", 0), ("b", 0), ("b", -5)], "g string, v bigint")
    assert _as_dict(exact_median(df, ["g"], "v", "m"), "m") == {"a": None, None: 1.5, "b": 0.0}
    assert _as_dict(lower_quantile(df, ["g"], "v", 0.3, "p"), "p") == {"a": None, None: 1, "b": -5}
    assert exact_median(df.limit(0), ["g"], "v", "m").isEmpty()
