"""Fingerprints that add up, and documents compared with their edited forms."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from cardlake.llm import multiset
from tests.llm.conftest import odd_rows


def test_order_does_not_matter_and_edits_add_up():
    a, b, c = "First line here.", "Second line, longer.", "Third."
    whole = multiset.vector(f"{a}\n{b}\n{c}")
    assert np.array_equal(whole, multiset.vector(f"{c}\n{a}\n{b}"))
    assert np.array_equal(whole, multiset.combined(multiset.vector(c), to=multiset.vector(f"{a}\n{b}")))
    assert np.array_equal(multiset.vector(a), multiset.combined(multiset.vector(""), multiset.vector(f"{b}\n{c}"), whole))
    assert not np.array_equal(whole, multiset.vector(f"{a}\n{b}"))
    assert multiset.likeness(whole, whole) == 1 and multiset.likeness(whole, multiset.vector("Other. Words.")) < 0.3


def test_odd_documents(odd_docs, no_docs):
    order = sorted(((r[0], r[1]) for r in odd_rows()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want = []
    for (i, text), (_, other) in zip(order, order[1:] + order[:1]):
        text, other = text or "", other or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        want.append((str(i), len(text), sha256(edited.encode()).hexdigest(), multiset.vector(text).tobytes().hex(),
                     multiset.likeness(multiset.vector(text), multiset.vector(other))))
    got = multiset.compare_with_edited(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256, r.fingerprint, r.near_next) for r in got) == sorted(want)
    assert multiset.compare_with_edited(no_docs).count() == 0


def test_an_only_row_follows_itself(odd_docs):
    row = multiset.compare_with_edited(odd_docs.where("doc_id = 4")).first()
    assert row.near_next == 1


def test_half_of_a_text_without_breaks_is_recognised():
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    for gap in (" ", ""):
        old, new = (gap.join("".join(rng.choices(letters, k=6)) for _ in range(300)) for _ in range(2))
        half = len(old) // 2
        edited = multiset.vector(old[:half] + new[half:])
        assert 0.35 < multiset.likeness(multiset.vector(old), edited) < 0.65
        assert multiset.likeness(multiset.vector(old), multiset.vector(new)) < 0.25


def test_parts_are_short_and_keep_every_character(monkeypatch):
    texts = [r[1] for r in odd_rows() if r[1]] + ["a" * 5000 + "\n\n" + "ab" * 70 + ". " + "c" * 71]
    whole = [list(multiset.parts(t)) for t in texts]
    for text, parts in zip(texts, whole):
        assert "".join(parts) == multiset.BREAK.sub("", text)
        assert all(0 < len(p) <= multiset.CUT_WITHIN + multiset.CUT_BY for p in parts)
    monkeypatch.setattr(multiset, "PLACES_AT_ONCE", 100)
    assert [list(multiset.parts(t)) for t in texts] == whole


def test_a_line_repeated_very_often_is_recognised():
    line = "This line of eighty characters stands in one text again and again, without end.\n"
    text = line * 40_000
    half = len(text) // 2
    assert multiset.likeness(multiset.vector(text), multiset.vector(text[:half])) > 0.99
