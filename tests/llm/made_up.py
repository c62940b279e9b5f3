"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, n bigint, row string, hash int"


def sentences(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Random words in sentences of about ten."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" + ("." if draw.random() < 0.1 else "") for _ in range(words))


def documents(spark, texts: dict[int | None, str | None] | list[tuple]):
    """A table of texts with further columns, whose names operators use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "s", 1, "r", 2) for i, t in rows], SCHEMA)
