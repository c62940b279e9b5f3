"""Constraint semantics on small hand-built tables, including NULL, boundary and empty inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.quality import (Check, has_completeness, has_size, has_type, is_complete, is_contained_in,
                                      is_non_negative, is_unique, run_check)
from quarry.plans.quality import bridge_check, posts_check, tags_check


def _status(spark, values, constraint, dtype="bigint"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    row = run_check(df, Check("t", "Warning", (constraint,))).first()
    return row["constraint_status"], row["constraint_message"], row["check_status"]


def test_unique_is_not_distinct(spark):
    assert _status(spark, [1, 2, 2, 3, None], is_unique("c"))[0] == "Failure"
    assert _status(spark, [1, 2, 3, None], is_unique("c"))[0] == "Success"


def test_a_column_of_nulls_only_is_unique(spark):
    df = spark.createDataFrame([(None,), (None,)], "a bigint")
    assert run_check(df, Check("c", "Warning", (is_unique("a"),))).first()["constraint_status"] == "Success"


def test_non_negative_lets_null_pass(spark):
    assert _status(spark, [0, 5, None], is_non_negative("c"))[0] == "Success"
    status, message, check_status = _status(spark, [0, -1], is_non_negative("c"))
    assert status == "Failure" and message == "Value: 1 of 2 rows do not meet the constraint requirement!"
    assert check_status == "Warning"


def test_empty_string_is_complete(spark):
    assert _status(spark, ["", "a"], is_complete("c"), "string")[0] == "Success"
    assert _status(spark, ["a", None], is_complete("c"), "string")[0] == "Failure"


def test_completeness_boundary_is_inclusive(spark):
    values = [1] * 44 + [None] * 56
    status, message, _ = _status(spark, values, has_completeness("c", 0.44))
    assert status == "Success" and message == ""
    assert _status(spark, [1] * 43 + [None] * 57, has_completeness("c", 0.44))[0] == "Failure"


def test_contained_in_compares_text(spark):
    assert _status(spark, [1, 3, None, 2], is_contained_in("c", ["1", "2"]))[0] == "Failure"
    assert _status(spark, [1, None, 2], is_contained_in("c", ["1", "2"]))[0] == "Success"
    assert _status(spark, [1, 1, 1, 3], is_contained_in("c", ["1"], minimum=0.75))[0] == "Success"


def test_has_type(spark):
    assert _status(spark, ["1", "-2", None], has_type("c", "integral"), "string")[0] == "Success"
    assert _status(spark, ["1", "x"], has_type("c", "integral"), "string")[0] == "Failure"


def test_empty_table_and_missing_column_fail_without_error(spark):
    empty = spark.createDataFrame([], "c bigint")
    rows = run_check(empty, Check("t", "Warning", (has_size(0), is_complete("c"), is_unique("c"),
                                                   has_completeness("c", 0.1), is_complete("nope")))).collect()
    assert [r["constraint_status"] for r in rows] == ["Success", "Failure", "Failure", "Failure", "Failure"]
    assert rows[-1]["constraint"] == "Complete(nope)"


def test_suite_shapes_and_order(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    rows = run_check(posts, posts_check()).collect()
    assert len(rows) == 26 and rows[0]["constraint"] == "Size" and rows[1]["constraint"] == "Unique(Id)"
    assert {r["check"] for r in rows} == {"Posts Check"} and {r["check_level"] for r in rows} == {"Warning"}
    assert len(tags_check().constraints) == 12 and len(bridge_check().constraints) == 6


def test_scan_metrics_share_one_scan(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "a bigint, b string")
    check = Check("t", "Warning", (has_size(1), is_complete("a"), is_complete("b"), is_non_negative("a"),
                                   has_completeness("b", 0.5), is_contained_in("b", ["a"])))
    plan = run_check(df, check)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") <= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_failed_filter_counts_null_status_as_failure(spark):
    from quarry.operators.quality import failed
    df = spark.createDataFrame([("Success",), ("Failure",), (None,)], "constraint_status string")
    assert failed(df).count() == 2
    assert failed(df.where(F.col("constraint_status") == "Success")).count() == 0


def test_a_number_with_a_line_break_is_no_number(spark):
    for kind, text in (("integral", "12"), ("fractional", "1.5e3"), ("boolean", "True")):
        assert _status(spark, [text, None], has_type("c", kind), "string")[0] == "Success"
        assert _status(spark, [text + "\n"], has_type("c", kind), "string")[0] == "Failure"
