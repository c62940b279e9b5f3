import numpy as np

from quarry.llm.vectors import nearest, neighbours_of_every

SCHEMA = "vec_id bigint, embedding array<float>, lane string"


def test_recall_and_exact_scores(spark):
    random = np.random.default_rng(1)
    x = (random.normal(size=(40, 32))[random.integers(0, 40, 3000)] + 0.5 * random.normal(size=(3000, 32))).astype(np.float32)
    x[10] = x[100] = x[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(5000, None, "x"), (5050, [0.0] * 32, "x"), (5100, [float("nan")] * 32, "x"), (5150, [None] * 32, "x"), (5200, [1.0], "x"), (None, rows[0][1], "x")]
    found = neighbours_of_every(spark.createDataFrame(rows, SCHEMA)).orderBy("query_id", "rank").collect()
    d = x.astype(float)
    d /= np.linalg.norm(d, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        own = [r for r in found if r.query_id == q]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        cosine = d @ d[q]
        assert all(abs(r.score - cosine[r.vec_id]) < 1e-12 and r.vec_id != q for r in own)
        cosine[q] = -2
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
    assert len(found) == 300 and hits >= 0.9 * 300
    assert [r.vec_id for r in found if r.query_id == 50][:2] == [10, 100]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.0, 1.0], "x"), (2, [1.0, 1.0], "x")], SCHEMA)
    assert [(r.vec_id, r["rank"]) for r in nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(2, 1), (1, 2)]
    assert nearest(few.where("false"), few).count() == 0
    assert nearest(few, few.where("false")).count() == 0
