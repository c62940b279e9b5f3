import numpy as np
import pytest

from quarry.llm import exact_search
from quarry.llm.exact_search import highest_products, highest_products_of_every

SCHEMA = "vec_id bigint, embedding array<float>, bin string"


def brute_force(rows, step, k):
    """Every pair scored with Python's integers."""
    whole = [(i, [int(np.floor(256 * float(x))) for x in np.float32(v)]) for i, v in rows]
    out = []
    for q, a in whole:
        if q % step == 0:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, n, i, -s) for n, (s, i) in enumerate(found, 1)]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect())


@pytest.mark.parametrize("block, enough", [(4096, 64), (7, 0)])
def test_equals_brute_force_with_a_common_vector(spark, monkeypatch, block, enough):
    monkeypatch.setattr(exact_search, "BLOCK", block)
    monkeypatch.setattr(exact_search, "ENOUGH", enough)
    random = np.random.default_rng(5)
    x = random.normal(size=(900, 8)) / 3
    x[200:500] = x[100]
    x[600:640] *= 40
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, []), (1100, [float("nan")] * 8), (1150, [None] * 8), (1200, [1.0]), (None, rows[0][1]), (1250, [float("inf")] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(5)
    assert result(highest_products_of_every(frame)) == brute_force(rows, 50, 5)


def test_few_equal_huge_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])]
    few = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert result(highest_products(few, few.where("vec_id = 0"))) == [(0, 1, 2, 65536), (0, 2, 3, 65536), (0, 3, 1, 0)]
    twice = few.where("vec_id = 0").unionByName(few.where("vec_id = 0"))
    assert len(result(highest_products(few, twice))) == 3
    large = spark.createDataFrame([(0, [1e30, 1.0], "x"), (1, [1e6, 3.0], "x"), (2, [-1e30, 0.0], "x")], SCHEMA)
    assert [r[2] for r in result(highest_products(large, large.where("vec_id = 0")))] == [1, 2]
    assert result(highest_products(few.where("false"), few)) == []
    assert result(highest_products(few, few.where("false"))) == []
    alone = few.where("vec_id = 0")
    assert result(highest_products(alone, alone)) == []


def test_equals_brute_force_with_a_crowd_of_like_vectors(spark):
    random = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=8) / 4 + random.normal(size=(3000, 8)) / 300)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    assert result(highest_products_of_every(frame, 100)) == brute_force(rows, 100, 5)


def test_equals_brute_force_with_large_components(spark):
    random = np.random.default_rng(2)
    x = random.normal(size=(300, 8))
    x[np.arange(300), random.integers(0, 8, 300)] = random.choice([1e7, -1.1e7, 3e6], 300)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    assert max(abs(s) for *_, s in brute_force(rows, 50, 5)) > 2 ** 62
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert result(highest_products_of_every(frame)) == brute_force(rows, 50, 5)
