"""Text quality scores from learned embeddings of words and character n-grams.

The model is a small supervised text classifier: every word and every run
of three or four characters inside a word hashes to a bucket with a learned
vector, a document is the mean of the vectors of all its features, and a
softmax over two outputs gives the probability that it is good text.  It is
trained by stochastic gradient descent in numpy on a bounded sample of
labelled documents and then applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
DIMENSION = 8
EPOCHS = 12
LEARNING_RATE = 0.5
# Labelled documents used for training at most, whatever the size of the corpus.
TRAINING_ROWS = 6000
# Characters turned into features at once; bounds memory for very long texts.
PIECE = 1 << 17

_BASE = 0x9E3779B1
_POWERS = np.cumprod(np.concatenate([[1], np.full(PIECE + 2, _BASE)]).astype(np.uint32), dtype=np.uint32)
_INVERSES = np.cumprod(
    np.concatenate([[1], np.full(PIECE + 2, pow(_BASE, -1, 1 << 32))]).astype(np.uint32), dtype=np.uint32
)


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes ^ np.uint32(kind * 0x32BE5AB9)) * np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)


def _pieces(text: str) -> Iterator[str]:
    """The text in parts of at most ``PIECE`` characters, cut between words where possible."""
    at = 0
    while len(text) - at > PIECE:
        cut = text.rfind(" ", at + 1, at + PIECE)
        cut = at + PIECE if cut < 0 else cut
        yield text[at:cut]
        at = cut
    yield text[at:]


def features(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all words and character n-grams, part by part.

    An n-gram may start or end with the white space around its word, which
    marks the word's ends, but never reaches over it.
    """
    for piece in _pieces(text or ""):
        points = np.frombuffer(f" {piece} ".encode("utf-32-le", "replace"), np.uint32)
        space = points <= 32
        if space.all():
            continue
        sums = np.concatenate([np.zeros(1, np.uint32), np.cumsum(points * _POWERS[: len(points)], dtype=np.uint32)])
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        starts = starts[: len(ends)]
        yield _bucket((sums[ends] - sums[starts]) * _INVERSES[starts], 1)
        three = points[:-2] + points[1:-1] * np.uint32(0x01000193) + points[2:] * np.uint32(0x9E3779B1)
        yield _bucket(three[~space[1:-1]], 2)
        four = three[:-1] + points[3:] * np.uint32(0x27D4EB2F)
        yield _bucket(four[~(space[1:-2] | space[2:-1])], 3)


@dataclass
class QualityModel:
    """What a trained model needs for scoring: the softmax over two outputs
    depends only on their difference, to which each bucket adds its own value."""

    values: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of good text; a text without words gets that of the bias alone."""
        total, count = 0.0, 0
        for buckets in features(text):
            total += float(self.values[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(count, 1), -30, 30))))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 1) -> QualityModel:
    """Train on documents given as distinct buckets and their shares of the features."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSION, 1 / DIMENSION, (1 << BUCKET_BITS, DIMENSION)).astype(np.float32)
    outputs, bias = np.zeros((2, DIMENSION), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(bags)
    done = 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            buckets, shares = bags[i]
            mean = shares @ vectors[buckets] if len(buckets) else np.zeros(DIMENSION, np.float32)
            logits = outputs @ mean + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            if len(buckets):
                # Shares of a long text are tiny; scaled by their norm, all texts teach alike.
                step = rate / float(shares @ shares) ** 0.5
                vectors[buckets] -= step * shares[:, None] * (error @ outputs)
            outputs -= rate * error[:, None] * mean
            bias -= np.float32(0.1 * rate) * error
    return QualityModel(vectors @ (outputs[1] - outputs[0]), float(bias[1] - bias[0]))


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for buckets in features(text):
        counts += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(counts)
    return used.astype(np.int32), (counts[used] / max(counts.sum(), 1)).astype(np.float32)


def _to_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [_bag(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.array([b.tobytes() for b, _ in bags], pa.binary()),
                pa.array([s.tobytes() for _, s in bags], pa.binary()),
            ],
            ["label", "buckets", "shares"],
        )


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((tuple(r.values()) for batch in batches for r in batch.to_pylist()), key=lambda r: (r[1], r[2], r[0]))
    if rows:
        bags = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for _, b, s in rows]
        model = fit(bags, [label for label, _, _ in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.values.astype(np.float32).tobytes()], pa.binary()), pa.array([model.bias])],
            ["values", "bias"],
        )


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to the documents that ``labels`` marks 0 or 1.

    At most about ``rows`` labelled documents are used, picked by a hash of
    ``doc_id``.  Ids labelled both ways are left out.  Without labels, the
    model scores every text 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label).cast("int").alias("label"), F.max(label).alias("__most")
    ).where("label = __most").drop("__most")
    share = min(1.0, rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
    bags = texts.mapInArrow(_to_bags, "label int, buckets binary, shares binary")
    fitted = bags.repartition(1).mapInArrow(_fit_rows, "values binary, bias double").collect()
    if not fitted:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted[0]["values"], np.float32), fitted[0]["bias"])


def scores(text: Column, model: QualityModel) -> Column:
    """Column with the model's score of each whole text, 0 to 1, computed in Arrow batches."""

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return of(text)


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those that a model trained on ``labels`` scores below ``least``.

    All columns are kept.  Null and empty texts get the score of a text
    without features.
    """
    return docs.where(scores(F.col("text"), train(docs, labels)) >= least)
