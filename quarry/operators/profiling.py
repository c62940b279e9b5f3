"""Column profiles and the constraints they suggest.

One aggregate over the table measures every column (non-NULL count, minimum,
distinct estimate, text values that parse as numbers or booleans); a second
grouped pass counts values exactly, but only for columns with few distinct values
by that estimate, which is taken with room for its error. The rules below then turn the small profile into suggestions, each with code that
builds the constraint with :mod:`quarry.operators.quality`.

``p`` is a share of the ``n`` rows and ``lower(p) = p - 1.96 * sqrt(p (1 - p) / n)``,
floored to two decimals, a conservative threshold for data like today's.

========================  ==========================================================
Rule                      Suggests when
========================  ==========================================================
complete                  completeness is 1
retain_completeness       0.2 < completeness < 1, with threshold ``lower(completeness)``
non_negative              a numeric column's minimum is at least 0
unique                    complete, and distinct values are within 8% of ``n``
category_list             text or integer column, at most 120 values, at most 10%
                          of them seen once
partial_category_list     as above but up to 40% seen once, and a proper subset of the
                          values covers 90% of rows, with threshold ``lower(cover)``
retain_type               every non-NULL text value parses as integral, fractional
                          or boolean
========================  ==========================================================
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quality import TYPE_PATTERNS

MAX_CATEGORIES = 120
SUGGESTION_SCHEMA = "table_name string, column_name string, rule string, description string, code string"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def lower_bound(p: float, n: int) -> float:
    """``p - 1.96 sqrt(p (1 - p) / n)`` floored to two decimals (0 when negative)."""
    if n <= 0:
        return 0.0
    value = p - 1.96 * math.sqrt(max(p * (1 - p), 0.0) / n)
    return max(math.floor(value * 100) / 100, 0.0)


def profile(df: DataFrame, exact_distinct: bool = False) -> list[dict]:
    """Per column: type, rows, non-NULL rows, minimum, distinct values and text parse counts."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"nn{i}"))
        aggs.append((F.count_distinct(c) if exact_distinct else F.approx_count_distinct(c, 0.02)).alias(f"d{i}"))
        if isinstance(f.dataType, _NUMERIC):
            aggs.append(F.min(c).cast("double").alias(f"min{i}"))
        if isinstance(f.dataType, T.StringType):
            for kind, pattern in TYPE_PATTERNS.items():
                aggs.append(F.count_if(c.rlike(pattern)).alias(f"{kind}{i}"))
    row = df.agg(*aggs).first().asDict()
    out = []
    for i, f in enumerate(fields):
        out.append({
            "column": f.name, "type": f.dataType, "n": row["_n"], "non_null": row[f"nn{i}"],
            "distinct": row[f"d{i}"], "min": row.get(f"min{i}"),
            "parses": {k: row.get(f"{k}{i}") for k in TYPE_PATTERNS} if isinstance(f.dataType, T.StringType) else {},
        })
    return out


def histograms(df: DataFrame, columns: list[str]) -> dict[str, list[tuple[str, int]]]:
    """Exact value counts (most frequent first) of a few low-cardinality columns."""
    if not columns:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s"))
    counts = stacked.select("s.*").where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    out: dict[str, list[tuple[str, int]]] = {c: [] for c in columns}
    for r in counts.collect():
        out[r["column_name"]].append((r["value"], r["n"]))
    for c in out:
        out[c].sort(key=lambda vc: (-vc[1], vc[0]))
    return out


def _values_code(values: list[str]) -> str:
    return "[" + ", ".join(repr(v) for v in values) + "]"


def suggest(df: DataFrame, table_name: str, exact_distinct: bool = False) -> DataFrame:
    """Suggested constraints for every column of ``df``: ``(table_name, column_name, rule, description, code)``."""
    prof = profile(df, exact_distinct)
    cat_cols = [p["column"] for p in prof
                if 0 < p["distinct"] <= 2 * MAX_CATEGORIES
                and isinstance(p["type"], (T.StringType, *_INTEGRAL))]
    hist = histograms(df, cat_cols)
    rows = []
    for p in prof:
        c, n, nn = p["column"], p["n"], p["non_null"]
        if n == 0:
            continue
        completeness = nn / n
        if nn == n:
            rows.append((table_name, c, "complete", f"'{c}' is not null", f'is_complete("{c}")'))
        elif completeness > 0.2:
            t = lower_bound(completeness, n)
            rows.append((table_name, c, "retain_completeness", f"'{c}' has less than {1 - t:.0%} missing values",
                         f'has_completeness("{c}", {t})'))
        if isinstance(p["type"], _NUMERIC) and p["min"] is not None and p["min"] >= 0:
            rows.append((table_name, c, "non_negative", f"'{c}' has no negative values", f'is_non_negative("{c}")'))
        if nn == n and abs(p["distinct"] - n) <= 0.08 * n:
            rows.append((table_name, c, "unique", f"'{c}' is unique", f'is_unique("{c}")'))
        if 0 < len(hist.get(c, [])) <= MAX_CATEGORIES:
            values = hist[c]
            singles = sum(1 for _, k in values if k == 1) / len(values)
            names = [v for v, _ in values]
            if singles <= 0.1:
                rows.append((table_name, c, "category_list", f"'{c}' has value range {', '.join(names)}",
                             f'is_contained_in("{c}", {_values_code(names)})'))
            elif singles <= 0.4:
                covered, subset = 0, []
                for v, k in values:
                    subset.append(v)
                    covered += k
                    if covered >= 0.9 * nn:
                        break
                if len(subset) < len(values):
                    share = (covered + (n - nn)) / n
                    t = lower_bound(share, n)
                    rows.append((table_name, c, "partial_category_list",
                                 f"'{c}' has value range {', '.join(subset)} for at least {t:.0%} of values",
                                 f'is_contained_in("{c}", {_values_code(subset)}, minimum={t})'))
        if isinstance(p["type"], T.StringType) and nn > 0:
            for kind in ("integral", "fractional", "boolean"):
                if p["parses"].get(kind) == nn:
                    rows.append((table_name, c, "retain_type", f"'{c}' has type {kind}", f'has_type("{c}", "{kind}")'))
                    break
    return df.sparkSession.createDataFrame(rows, SUGGESTION_SCHEMA)
