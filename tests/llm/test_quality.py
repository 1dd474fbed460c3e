"""Held-out accuracy of the quality classifier on made-up good and poor texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardlake.llm import quality
from tests.llm.conftest import odd_rows, prose


def test_held_out_accuracy_and_odd_documents(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text = prose(rng, rng.randrange(30, 200))
        rows.append((i, text if i % 4 else " ".join(w + rng.choice(("$$$", "%%%")) for w in text.split()), int(i % 4 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.drop("quality"), docs.select("doc_id", "quality").where("doc_id < 400"))
    held_out = docs.where("doc_id >= 400").select("quality", quality.scores(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.quality for r in held_out) >= 195
    scores = odd_docs.select(quality.scores(F.col("text"), model).alias("score")).collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scores)
    none = quality.train(no_docs, docs.select("doc_id", "quality").limit(0))
    assert none.score("anything") == none.score(None) == 0.5
    kept = quality.drop_poor(docs.withColumnRenamed("quality", "label"), docs.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text", "label"] and 440 <= kept.count() <= 460


def test_long_texts_are_scored_whole(monkeypatch):
    text = prose(random.Random(1), 5000)
    whole = sorted(b for part in quality.features(text) for b in part.tolist())
    monkeypatch.setattr(quality, "PIECE", 1000)
    parts = sorted(b for part in quality.features(text) for b in part.tolist())
    assert len(whole) == len(parts) and whole == parts
