"""Every constraint of the three suites passes just at its limit and fails just below."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry import schemas
from quarry.plans.quality import bridge_suite, posts_suite, tags_suite

POSTS = ("posts", posts_suite, 20000, {"AnswerCount": 0.44, "Title": 0.44, "ParentId": 0.45, "LastEditDate": 0.59, "LastEditorUserId": 0.58,
                                       "ViewCount": 0.44, "Tags": 0.44, "OwnerUserId": 0.98},
         {"PostTypeId": (["1", "2", "4", "5", "6", "7"], "3"), "ContentLicense": (["CC BY-SA 4.0", "CC BY-SA 3.0"], "CC BY-SA 4.0 ")}, 26)
TAGS = ("tags", tags_suite, 900, {"ExcerptPostId": 0.77, "WikiPostId": 0.77}, {}, 12)
BRIDGE = ("posts_tags", bridge_suite, 30000, {}, {}, 6)


def table(spark, name, rows, shares, allowed, sound):
    """Rows that just meet every limit or, if not ``sound``, just miss each: few values, one NULL, one negative, one repeated."""
    i, columns = F.col("id"), {}
    for field in schemas.TABLE_SCHEMAS[name].fields:
        c, kind = field.name, field.dataType.simpleString()
        value = F.lit("2020-01-01") if kind.startswith("timestamp") else i
        if c in allowed:
            good, bad = allowed[c]
            value = F.element_at(F.array(*map(F.lit, good)), (i % len(good) + 1).cast("int"))
            value = value if sound else F.when(i == 3, bad).otherwise(value)
        value = value.cast("string")
        if not sound and kind == "bigint":
            value = F.when(i == 1, "-1").when(i == 2, "4").otherwise(value)
        if not sound and c == "TagName":
            value = F.when(i == 2, "4").otherwise(value)
        if c in shares:
            value = F.when(i < (math.ceil(shares[c] * rows - 1e-9) if sound else math.ceil(shares[c] * rows - 1e-9) - 1), value)
        elif not sound:
            value = F.when(i != 0, value)
        columns[c] = value.cast(field.dataType)
    return spark.range(rows).select(*[v.alias(c) for c, v in columns.items()])


@pytest.mark.parametrize("suite", [POSTS, TAGS, BRIDGE], ids=lambda s: s[0])
def test_every_limit(spark, suite):
    name, check, size, shares, allowed, constraints = suite
    at = check(table(spark, name, size, shares, allowed, True)).collect()
    assert len(at) == constraints and {r["constraint_status"] for r in at} == {"Success"}
    below = check(table(spark, name, size - 1, shares, allowed, False)).collect()
    assert [r["constraint"] for r in below if r["constraint_status"] != "Failure"] == []
