"""Declarative data-quality checks evaluated as DataFrame aggregates.

A :class:`Check` is a named, levelled list of :class:`Constraint` specs. Running
it compiles every scan metric of a table (row count, non-NULL counts, sign and
allowed-value violations) into **one** ``agg`` over the table, plus one
grouped pass for the columns that must be unique. The result is a small
DataFrame with one row per constraint:

``check, check_level, check_status, constraint, constraint_status, constraint_message``

``constraint_status`` is ``Success`` or ``Failure``; ``check_status`` is
``Success`` when every constraint of the check passed, else the check's level.
An empty table, an undefined ratio or a missing column gives a ``Failure`` row,
never an exception. Messages hold only integers, so they are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "Success"
FAILURE = "Failure"

RESULT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("check_level", T.StringType()),
    T.StructField("check_status", T.StringType()),
    T.StructField("constraint", T.StringType()),
    T.StructField("constraint_status", T.StringType()),
    T.StructField("constraint_message", T.StringType()),
])
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]


@dataclass(frozen=True)
class Constraint:
    """One rule on a table or column.

    kind: ``size`` (row count at least ``minimum``), ``complete`` (no NULL),
    ``completeness`` (non-NULL share at least ``minimum``), ``unique`` (every
    non-NULL value on exactly one row), ``non_negative`` (every non-NULL value
    >= 0), ``contained_in`` (every non-NULL value, as text, in ``values``; with
    ``minimum``, at least that share of rows NULL or in ``values``) or
    ``has_type`` (every non-NULL text value parses as ``values[0]``:
    ``integral``, ``fractional`` or ``boolean``).
    """

    kind: str
    column: str | None = None
    minimum: float | None = None
    values: tuple[str, ...] = ()
    hint: str = ""

    @property
    def label(self) -> str:
        names = {"size": "Size", "complete": "Complete", "completeness": "Completeness", "unique": "Unique",
                 "non_negative": "NonNegative", "contained_in": "ContainedIn", "has_type": "HasType"}
        base = names[self.kind]
        return base if self.column is None else f"{base}({self.column})"


def has_size(minimum: int) -> Constraint:
    return Constraint("size", minimum=minimum)


def is_complete(column: str) -> Constraint:
    return Constraint("complete", column)


def has_completeness(column: str, minimum: float, hint: str | None = None) -> Constraint:
    return Constraint("completeness", column, minimum=minimum,
                      hint=hint if hint is not None else f"At least {minimum} of the values must be present!")


def is_unique(column: str) -> Constraint:
    return Constraint("unique", column)


def is_non_negative(column: str) -> Constraint:
    return Constraint("non_negative", column)


def is_contained_in(column: str, values: list[str] | tuple[str, ...], minimum: float | None = None) -> Constraint:
    return Constraint("contained_in", column, minimum=minimum, values=tuple(values))


#: Text forms accepted by ``has_type``.
TYPE_PATTERNS = {
    "integral": r"^[+-]?[0-9]+\z",
    "fractional": r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?\z",
    "boolean": r"^(?i)(true|false)\z",
}


def has_type(column: str, kind: str) -> Constraint:
    if kind not in TYPE_PATTERNS:
        raise ValueError(kind)
    return Constraint("has_type", column, values=(kind,))


@dataclass(frozen=True)
class Check:
    name: str
    level: str
    constraints: tuple[Constraint, ...] = field(default_factory=tuple)


def _fail_message(bad: Column, total: Column, hint: str) -> Column:
    text = F.concat(F.lit("Value: "), bad.cast("string"), F.lit(" of "), total.cast("string"),
                    F.lit(" rows do not meet the constraint requirement!"))
    return F.concat(text, F.lit(" " + hint)) if hint else text


def _row(i: int, c: Constraint, passed: Column, message: Column) -> Column:
    ok = F.coalesce(passed, F.lit(False))
    return F.struct(
        F.lit(i).alias("idx"), F.lit(c.label).alias("constraint"),
        F.when(ok, SUCCESS).otherwise(FAILURE).alias("constraint_status"),
        F.when(ok, F.lit("")).otherwise(message).alias("constraint_message"))


def _scan_row(i: int, c: Constraint, n: Column, col: Column | None) -> Column:
    """Result struct of a constraint that needs only the fused scan aggregate."""
    empty = F.lit("Value: no rows; the ratio is undefined!")
    if c.kind == "size":
        return _row(i, c, n >= F.lit(c.minimum), F.concat(F.lit("Value: "), n.cast("string"),
                                                          F.lit(" rows do not meet the constraint requirement!")))
    if c.kind == "complete":
        nulls = n - F.count(col)
        return _row(i, c, (n > 0) & (nulls == 0), F.when(n == 0, empty).otherwise(_fail_message(nulls, n, c.hint)))
    if c.kind == "completeness":
        present = F.count(col)
        share = F.try_divide(present.cast("double"), n.cast("double"))
        return _row(i, c, share >= F.lit(float(c.minimum)),
                    F.when(n == 0, empty).otherwise(_fail_message(n - present, n, c.hint)))
    if c.kind == "non_negative":
        bad = F.count_if(col < 0)
        return _row(i, c, (n > 0) & (bad == 0), F.when(n == 0, empty).otherwise(_fail_message(bad, n, c.hint)))
    if c.kind == "contained_in":
        bad = F.count_if(col.isNotNull() & ~col.cast("string").isin(*c.values))
        if c.minimum is None:
            passed = (n > 0) & (bad == 0)
        else:
            passed = F.try_divide((n - bad).cast("double"), n.cast("double")) >= F.lit(float(c.minimum))
        return _row(i, c, passed, F.when(n == 0, empty).otherwise(_fail_message(bad, n, c.hint)))
    if c.kind == "has_type":
        bad = F.count_if(col.isNotNull() & ~col.cast("string").rlike(TYPE_PATTERNS[c.values[0]]))
        return _row(i, c, (n > 0) & (bad == 0), F.when(n == 0, empty).otherwise(_fail_message(bad, n, c.hint)))
    raise ValueError(c.kind)


def unique_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, non_null_rows, distinct_values, unique_values, all_rows)`` for each column.

    All columns are unpivoted into one ``(column_name, value)`` stream and counted
    in a single grouped pass. Values are compared as exact text (long strings by
    their SHA-256 digest, so wide bodies are not shuffled whole).
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, non_null_rows bigint, "
                                                   "distinct_values bigint, unique_values bigint, all_rows bigint")
    types = dict(df.dtypes)

    def key(c: str) -> Column:
        v = F.col(c)
        if types[c] == "string":
            return F.when(F.length(v) > 64, F.concat(F.lit("h:"), F.sha2(v, 256))).otherwise(F.concat(F.lit("v:"), v))
        return v.cast("string")

    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), key(c).alias("value")) for c in columns])).alias("s")).select("s.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    known = F.col("value").isNotNull()
    per_col = per_value.groupBy("column_name").agg(
        F.sum(F.when(known, F.col("cnt"))).alias("non_null_rows"), F.count_if(known).alias("distinct_values"),
        F.count_if(known & (F.col("cnt") == 1)).alias("unique_values"), F.sum("cnt").alias("all_rows"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(F.broadcast(per_col), "column_name", "left")  # one row per column
    return out.select("column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("non_null_rows", "distinct_values", "unique_values", "all_rows")])


def run_check(df: DataFrame, check: Check) -> DataFrame:
    """Evaluate every constraint of ``check`` on ``df``; one result row per constraint, in order."""
    spark = df.sparkSession
    present = set(df.columns)
    n = F.count(F.lit(1))
    scan_rows: list[Column] = []
    unique_cols: list[tuple[int, Constraint]] = []
    static_rows: list[tuple[int, str, str, str]] = []
    for i, c in enumerate(check.constraints):
        if c.column is not None and c.column not in present:
            static_rows.append((i, c.label, FAILURE, f"Input data does not include column {c.column}!"))
        elif c.kind == "unique":
            unique_cols.append((i, c))
        else:
            scan_rows.append(_scan_row(i, c, n, F.col(c.column) if c.column else None))

    parts: list[DataFrame] = []
    if scan_rows:
        parts.append(df.agg(F.array(*scan_rows).alias("r")).select(F.inline("r")))
    if unique_cols:
        counts = unique_counts(df, [c.column for _, c in unique_cols])
        idx = spark.createDataFrame([(i, c.column, c.label) for i, c in unique_cols],
                                    "idx int, column_name string, constraint string")
        joined = idx.join(F.broadcast(counts), "column_name", "left")  # one row per unique column
        dup = F.col("non_null_rows") - F.col("unique_values")
        ok = (F.col("all_rows") > 0) & (dup == 0)
        parts.append(joined.select(
            "idx", "constraint", F.when(ok, SUCCESS).otherwise(FAILURE).alias("constraint_status"),
            F.when(ok, F.lit("")).when(F.col("all_rows") == 0, F.lit("Value: no values; the ratio is undefined!"))
            .otherwise(_fail_message(dup, F.col("non_null_rows"), "")).alias("constraint_message")))
    if static_rows:
        parts.append(spark.createDataFrame(static_rows, "idx int, constraint string, constraint_status string, "
                                                        "constraint_message string"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # One row per constraint: the check status is a window over a handful of rows.
    everything = rows.withColumn("_all_ok", F.min((F.col("constraint_status") == SUCCESS).cast("int")).over(
        Window.partitionBy()))
    return everything.select(
        F.lit(check.name).alias("check"), F.lit(check.level).alias("check_level"),
        F.when(F.col("_all_ok") == 1, SUCCESS).otherwise(check.level).alias("check_status"),
        "constraint", "constraint_status", "constraint_message", "idx").orderBy("idx").drop("idx")


def failed(results: DataFrame) -> DataFrame:
    """Results whose status is not exactly ``Success`` (NULL included)."""
    return results.where(~F.col("constraint_status").eqNullSafe(SUCCESS))
