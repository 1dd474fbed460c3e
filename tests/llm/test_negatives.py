"""Hard negatives against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import blocks, negatives

SCHEMA = "vec_id long, label int, vector array<long>, windows int, block int"


def plain(rows: list[tuple], anchors: set[int], positives: int, count: int) -> list[tuple]:
    found = []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector)
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:count]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("smallest", [blocks.SMALLEST, 70])
def test_equal_to_all_inner_products(spark, monkeypatch, smallest):
    monkeypatch.setattr(blocks, "SMALLEST", smallest)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (400, 20))
    vectors[50:60] = vectors[7]  # ties
    vectors[60:65] = 0
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, i % 2, [i + 1, 2]) for i in range(6)]  # another length
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    got = negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0, positives=4, negatives=6).collect()
    assert sorted(map(tuple, got)) == plain(rows, set(range(0, 1010, 10)), 4, 6)


def test_odd_rows(spark):
    rows = [(0, 1, [2, 0]), (1, 1, [5, 0]), (1, 1, [5, 0]), (2, 2, [3, 9]), (3, None, [3, 0]), (None, 2, [3, 0]), (4, 2, None), (5, 2, []),
            (6, 2, [3, None]), (7, 1, [-1, 0])]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert [tuple(r) for r in negatives.hard_negatives(docs, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 10, 6)]
    assert negatives.hard_negatives(docs.limit(0), F.col("vec_id") == 0).count() == 0


def test_embeddings_as_whole_numbers(spark):
    rows = [(1, 2, [0.5, -0.001]), (2, 2, None), (3, 2, [float("nan")]), (4, 2, [None, 1.0]), (5, None, [1.0])]
    got = negatives.whole_numbers(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert [tuple(r) for r in got] == [(1, 2, [128, -1]), (5, None, [256])]
