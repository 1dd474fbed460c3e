"""Hard negatives for training embeddings, mined with an L2AP-style threshold join.

A hard negative of an anchor has another label but scores nearly as high as
one of the anchor's positives.  The search asks for all vectors whose inner
product with the anchor reaches a threshold.  Dimensions are taken in groups,
each with an inverted file.  The file of a group leaves out the vectors whose
norm from that group on is too small to bring the threshold, and a vector is
dropped as soon as its partial score and the norms that remain cannot reach
it.  If too few vectors are found, the threshold is lowered, until every
window of scores is full or exhausted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.blocks import Answer, matrix, search_blocks
from cardlake.sources.sinks import saved

# Dimensions that are added up together.
GROUP = 8
# The first threshold for positives, as a cosine, and the first step by which thresholds fall; steps double.
FIRST_COSINE, FIRST_STEP = 0.5, 0.1


class ThresholdIndex:
    """Finds the rows of a matrix of whole numbers whose inner product with a query reaches a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        # Dimensions that hold most come first, so that little is left early.
        order = np.argsort(-(vectors * vectors).sum(axis=0), kind="stable")
        self.groups = [order[i : i + GROUP] for i in range(0, len(order), GROUP)]
        squares = [(vectors[:, g] ** 2).sum(axis=1) for g in self.groups]
        # Norm of each row from every group on; nothing is left after the last one.
        self.left = np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares[::-1]], axis=0)[::-1])
        self.files = []
        for group, left in zip(self.groups, self.left):
            rows = np.argsort(-left, kind="stable")
            self.files.append((rows, -left[rows], vectors[np.ix_(rows, group)]))
        self.largest = float(self.left[0].max())

    def reaching(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows with a score of ``least`` or more, and their scores."""
        left = np.sqrt(np.cumsum([0.0, *((query[g] ** 2).sum() for g in self.groups[::-1])])[::-1])
        # Scores are whole numbers, so half of one makes up for rounding in the bounds.
        bound, norm = least - 0.5, max(left[0], 1e-9)
        scores, dropped, touched = np.zeros(len(self.vectors)), np.zeros(len(self.vectors), bool), None
        for i, (group, (rows, norms, values)) in enumerate(zip(self.groups, self.files)):
            n = int(np.searchsorted(norms, -bound / norm, "right"))
            rows = rows[:n]
            touched = rows if touched is None else touched
            open_ = ~dropped[rows]
            rows = rows[open_]
            scores[rows] += values[:n][open_] @ query[group]
            dropped[rows] = scores[rows] + left[i + 1] * self.left[i + 1][rows] < bound
        found = np.sort(touched[~dropped[touched]])
        exact = self.vectors[found] @ query
        return found[exact >= least], exact[exact >= least]


def fill_windows(index: ThresholdIndex, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
                 count: int, first: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, both ends included, its ``count`` highest-scoring ``allowed`` rows and their scores.

    The threshold starts at ``first``.  Equal scores keep the order of rows.
    """
    nothing_below = -index.largest * float(np.sqrt((query * query).sum())) - 1
    least, step = first, max(1.0, FIRST_STEP * abs(first))
    while True:
        least = max(least, nothing_below)
        rows, scores = index.reaching(query, least)
        scores, rows = scores[allowed[rows]], rows[allowed[rows]]
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) < count and least > max(low, nothing_below):
                break
            best = inside[np.argsort(-scores[inside], kind="stable")[:count]]
            found.append((rows[best], scores[best]))
        else:
            return found
        least, step = least - step, 2 * step


def _searcher(block: pa.Table, same_label: bool, count: int) -> Answer:
    ids, labels, index = block["vec_id"].to_numpy(), block["label"].to_numpy(), ThresholdIndex(matrix(block["vector"]))
    typical = float(np.median(index.left[0]))

    def answer(queries: pa.Table) -> pa.RecordBatch:
        out = []
        for anchor, label, query, windows in zip(
            queries["vec_id"].to_pylist(), queries["label"].to_pylist(), matrix(queries["vector"]), queries["windows"].to_pylist()
        ):
            allowed = (labels == label) & (ids != anchor) if same_label else labels != label
            if windows:
                limits = [(w["low"], w["high"]) for w in windows]
                first = min(high for _, high in limits)
            else:
                limits = [(-np.inf, np.inf)]
                first = FIRST_COSINE * typical * float(np.sqrt((query * query).sum()))
            for (low, high), (rows, scores) in zip(limits, fill_windows(index, query, allowed, limits, count, first)):
                window = (int(low), int(high)) if windows else (None, None)
                out += [(anchor, *window, i, int(s)) for i, s in zip(ids[rows].tolist(), scores.tolist())]
        columns = zip(*out) if out else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "low", "high", "vec_id", "score"])

    return answer


def whole_numbers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and the ``embedding`` times ``scale``, rounded down, as ``vector``.

    Rows whose embedding is null or holds a null or non-finite number are left out.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", "label", vector.alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest positives.

    ``vectors`` has columns ``vec_id``, ``label`` and ``vector``, an array of
    whole numbers.  Scores are inner products with the anchor; higher ones come
    first, and ties go to the smaller ``vec_id``.  The positives of an anchor
    are the first other rows of its label.  The negatives for a positive are
    the first rows of other labels that score between ``low`` and ``high`` per
    cent of what the positive scores.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Fewer rows than asked for are returned where there are
    no more, none for positives with a negative score.  Rows with a null in any
    of the three columns or inside of the vector take no part, nor do empty
    vectors; vectors of different length have no score; of rows repeating an
    id, the one with the smallest label and vector counts.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x))
    rows = saved(
        vectors.where(whole)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))).alias("row"))
        .select("vec_id", "row.*"),
        "labelled-vectors",
    )
    anchors = rows.where(is_anchor)
    schema, windows = "anchor_id long, low long, high long, vec_id long, score long", "array<struct<low:long,high:long>>"

    def first(found: DataFrame, n: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = search_blocks(rows, anchors.withColumn("windows", F.lit(None).cast(windows)), lambda block: _searcher(block, True, positives), schema)
    near = saved(
        first(near, positives, "anchor_id").select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.ceil(F.col("score") * low / 100).alias("low"), F.floor(F.col("score") * high / 100).alias("high"),
        ).where("positive_score >= 0"),
        "positives",
    )
    asked = near.where("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    found = search_blocks(rows, anchors.join(asked, "vec_id"), lambda block: _searcher(block, False, negatives), schema)
    return near.join(first(found, negatives, "anchor_id", "low", "high"), ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
