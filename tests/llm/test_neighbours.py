"""Neighbours found by the permutation index against all cosines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import blocks, neighbours

SCHEMA = "vec_id long, embedding array<float>, query_id long, part int"


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LARGEST", 1500)
    monkeypatch.setattr(neighbours, "RERANK_LEAST", 300)
    vectors = np.random.default_rng(1).normal(size=(5000, 32)).astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)], SCHEMA)
    got = neighbours.nearest_neighbours(docs, F.col("vec_id") % 50 == 0, 5).collect()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    hits = 0
    for q in range(0, 5000, 50):
        scores = exact @ exact[q]
        scores[q] = -2
        rows = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in rows)
        hits += len({r.vec_id for r in rows} & set(np.argsort(-scores)[:5].tolist()))
    assert hits / 500 >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (None, [1.0, 1.0])]
    docs = spark.createDataFrame([(*r, 7, 7) for r in rows], SCHEMA)
    got = neighbours.nearest_neighbours(docs, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 1, 1.0), (0, 2, 1.0), (0, 3, 0.0)]
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(
        docs.select("vec_id", F.when(F.col("vec_id") > 1, F.concat("embedding", "embedding")).otherwise(F.col("embedding")).alias("embedding")),
        F.col("vec_id") == 2, 5).collect()] == [(2, 3)]
    assert neighbours.nearest_neighbours(docs.limit(0), F.col("vec_id") == 0, 5).count() == 0
