"""Suggested constraints on both sides of every rule's limit."""

from __future__ import annotations

import pytest

from quarry.operators.profiling import suggest

N = 1000


def spread(counts: list[int]) -> list[str]:
    """``counts[i]`` copies of the i-th value."""
    return [f"v{i:03d}" for i, n in enumerate(counts) for _ in range(n)]


#: The values of a column, filled up with NULLs to ``N`` rows, and the rules that apply to it.
CASES = {
    "full": ([i % 7 for i in range(N)], {"complete", "non_negative", "category_list"}),
    "one_null": ([i % 7 for i in range(N - 1)], {"retain_completeness", "non_negative", "category_list"}),
    "share_above_limit": ([0.5] * 201, {"retain_completeness", "non_negative"}),
    "share_at_limit": ([0.5] * 200, {"non_negative"}),
    "negative": ([-1.0] + [0.5] * (N - 1), {"complete"}),
    "nearly_unique": ([float(i % 920) - 1 for i in range(N)], {"complete", "unique"}),
    "less_unique": ([float(i % 919) - 1 for i in range(N)], {"complete"}),
    "most_categories": (spread([41] + [8] * 119) + ["v001"] * 7, {"complete", "category_list"}),
    "too_many_categories": (spread([40] + [8] * 120), {"complete"}),
    "few_seen_once": (spread([112, 111, 111, 111, 111, 111, 111, 111, 110, 1]), {"complete", "category_list"}),
    "some_seen_once": (spread([166, 166, 166, 166, 166, 166, 1, 1, 1, 1]), {"complete", "partial_category_list"}),
    "half_seen_once": (spread([199, 199, 199, 199, 199, 1, 1, 1, 1, 1]), {"complete"}),
    "whole_numbers": ([str(i) for i in range(500)], {"retain_completeness", "retain_type"}),
    "not_all_numbers": ([str(i) for i in range(499)] + ["x"], {"retain_completeness"}),
}


@pytest.fixture(scope="module")
def rules(spark):
    columns = {name: [*values, *[None] * (N - len(values))] for name, (values, _) in CASES.items()}
    kinds = {int: "bigint", float: "double", str: "string"}
    schema = ", ".join(f"{name} {kinds[type(values[0])]}" for name, values in columns.items())
    found: dict[str, set[str]] = {name: set() for name in CASES}
    for r in suggest(spark.createDataFrame(list(zip(*columns.values())), schema), "t", exact_distinct=True).collect():
        found[r.column_name].add(r.rule)
    return found


@pytest.mark.parametrize("name", CASES)
def test_rules(rules, name):
    assert len(CASES[name][0]) <= N and rules[name] == CASES[name][1]


def test_an_empty_table_suggests_nothing(spark):
    assert suggest(spark.createDataFrame([], "a string, b int"), "t").count() == 0
