import numpy as np
from pyspark.sql import functions as F

from salesstrata.llm import topk


def _brute(rows, queries, k):
    out = set()
    for q in queries:
        scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


def test_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 64)
    random = np.random.default_rng(1)
    rows = {i: random.integers(-40, 40, 12) for i in range(900)}
    rows |= {i: rows[3] for i in range(900, 1000)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id bigint, terms array<bigint>")
    found = topk.nearest(df, F.col("vec_id") % 50 == 0, k=10)
    assert {tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect()} == _brute(rows, range(0, 1000, 50), 10)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [0.5, -0.001]), (1, [None, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [1.0, 1.0])]
    df = topk.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert {r.vec_id: r.terms for r in df.collect()} == {0: [512, -2], 5: [1024, 1024]}
    assert [tuple(r) for r in topk.nearest(df, F.col("vec_id") == 0).collect()] == [(0, 1, 5, 512 * 1024 - 2 * 1024)]
    assert topk.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
