"""Approximate nearest neighbours by cosine, with a permutation index.

Some vectors of each block of the index serve as pivots.  Every vector is
represented by the order in which it sees the pivots, nearest first.  The
index keeps one inverted file per pivot, with the place that the pivot has
in each vector's order.  A query adds up, file by file, how far each place
is from its own -- the footrule distance between the two orders -- and only
the vectors with the smallest sums are compared by their true cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.blocks import Answer, matrix, search_blocks
from cardlake.sources.sinks import saved

PIVOTS = 128
# Of each block, so many vectors are compared by cosine: a fixed number and a share.
RERANK_LEAST = 500
RERANK_SHARE = 0.05


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can take part, each once.

    Left out are rows without an id and vectors that are null, empty, all
    zeros or hold a null or non-finite number.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~odd)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .dropDuplicates(["vec_id"])
    )


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector (row) and pivot (column), the pivot's place in the vector's order."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    found = np.empty(order.shape, np.int16)
    np.put_along_axis(found, order, np.arange(order.shape[1], dtype=np.int16)[None, :], 1)
    return found


def _searcher(block: pa.Table, nearest: int) -> Answer:
    """Finds the ``nearest`` rows of one index block for each query of a batch."""
    ids, vectors = block["vec_id"].to_numpy(), matrix(block["vector"])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    pivots = np.unique(np.linspace(0, len(ids) - 1, PIVOTS).astype(int))
    pivots = vectors[pivots] / norms[pivots, None]
    files = np.ascontiguousarray(places(vectors, pivots).T)
    reranked = RERANK_LEAST + int(RERANK_SHARE * len(ids))

    def answer(asked: pa.Table) -> pa.RecordBatch:
        found, queries = [], matrix(asked["vector"])
        for query_id, query, own in zip(asked["vec_id"].to_pylist(), queries, places(queries, pivots)):
            footrule = np.abs(files - own[:, None]).sum(axis=0, dtype=np.int32)
            near = np.argpartition(footrule, reranked)[: reranked + 1] if reranked < len(ids) else np.arange(len(ids))
            near = np.sort(near)
            near = near[ids[near] != query_id]
            # Summed row by row, so that equal vectors get equal scores.
            scores = (vectors[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
            best = np.argsort(-scores, kind="stable")[:nearest]
            found += zip([query_id] * len(best), ids[near[best]].tolist(), scores[best].tolist())
        columns, kinds = zip(*found) if found else [[]] * 3, (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], ["query_id", "vec_id", "score"])

    return answer


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 5) -> DataFrame:
    """The ``nearest`` other vectors of every row for which ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``: rank 1 is the largest cosine,
    ties go to the smaller ``vec_id``.  The index is cut into blocks, each with
    pivots of its own, and every query is put to every block.  Vectors that
    :func:`usable` leaves out take no part, and a vector's neighbours are among
    those of its own length; of rows repeating an id, one counts.  With fewer
    other vectors than ``nearest``, all are returned; an empty table gives no
    rows.
    """
    vectors = saved(usable(vectors), "usable-vectors")
    found = search_blocks(
        vectors, vectors.where(is_query), lambda block: _searcher(block, nearest), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
