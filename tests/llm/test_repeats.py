"""Repeat removal against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from cardlake.llm import repeats
from tests.llm.conftest import odd_rows, prose


def plain(texts: list[str | None], window: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(c for c, g in zip(d, gone) if not g)
        n_spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(d), sum(gone), n_spans, sha256(kept).hexdigest()))
    return out


def check(spark, rows, window, schema="doc_id long, text string"):
    got = repeats.remove_repeats(spark.createDataFrame(rows, schema).repartition(3), window).collect()
    want = Counter((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows], window)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want


def test_odd_documents(spark, odd_docs, no_docs):
    rows = [r[:2] for r in odd_rows()]
    got = repeats.remove_repeats(odd_docs).collect()
    want = Counter((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows], 400)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want
    assert repeats.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("compared", [200, 2])
def test_shared_passages_in_different_surroundings(spark, monkeypatch, compared):
    """With a low limit, almost every anchor is too frequent for one task and is cut again."""
    monkeypatch.setattr(repeats, "COMPARED_AT_ONCE", compared)
    rng = random.Random(8)
    shared = [prose(rng, n) for n in (8, 12, 14, 20, 60)]
    rows = []
    for i in range(60):
        parts = [prose(rng, rng.randrange(1, 12)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(rng.randrange(1, 7))]
        text = " ".join(parts)
        if i % 5 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        rows.append((i, text))
    check(spark, rows, 100)


def test_texts_longer_than_one_piece(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 700)
    rng = random.Random(9)
    text = prose(rng, 600)
    check(spark, [(1, text), (2, prose(rng, 50) + text[300:2500]), (3, text[-900:])], 100)
