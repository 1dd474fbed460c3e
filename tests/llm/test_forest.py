"""Near-duplicates from the LSH forest against all pairs of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cardlake.llm import forest
from tests.llm.conftest import SCHEMA, odd_rows, prose


def plain(rows: list[tuple], shingle: int, percent: int) -> list[tuple]:
    """Sizes and smallest ids of all groups, found by comparing every pair."""
    sets = []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, min(1, len(words))))})
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    ids = [[r[0] for r, h in zip(rows, group) if h == g and r[0] is not None] for g in group]
    return sorted(((r[0], len(s), min(i, default=None)) for r, s, i in zip(rows, sets, ids)), key=str)


def edited(rng: random.Random, text: str, share: float) -> str:
    words = text.split(" ")
    for i in range(round(share * len(words))):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def found(docs, shingle: int = 4, percent: int = 80) -> list[tuple]:
    return sorted(map(tuple, forest.near_duplicates(docs, shingle, percent).collect()), key=str)


@pytest.mark.parametrize("most_sets", [forest.MOST_SETS, 12])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, most_sets):
    monkeypatch.setattr(forest, "MOST_SETS", most_sets)
    rng = random.Random(8)
    first = prose(rng, 200)
    texts = [edited(rng, first, rng.uniform(0, 0.03)) for _ in range(60)]
    for _ in range(80):
        base = prose(rng, rng.randrange(3, 300))
        texts += [base, edited(rng, base, rng.uniform(0.01, 0.1)), edited(rng, base, 0.03)]
    rows = [(i, t, *[None] * 6) for i, t in enumerate(texts)]
    got = found(spark.createDataFrame(rows, SCHEMA))
    assert got == plain(rows, 4, 80)
    assert len({r[2] for r in got}) < len(texts) - 60


def test_links_at_the_very_limit():
    a, b = range(100, 190), range(110, 200)  # 80 in common of 100
    sets = [forest.np.array([*s], forest.np.uint64) for s in (a, b, range(20), range(109, 199), range(5))]
    assert forest.links_in(sets[:2], 80) == [(0, 1)]
    assert forest.links_in([sets[0], sets[1][1:]], 80) == []
    assert {frozenset(link) for link in forest.links_in(sets, 80)} == {frozenset((0, 1)), frozenset((0, 3))}


def test_sets_that_agree_in_all_values_are_joined(spark, monkeypatch):
    monkeypatch.setattr(forest, "MOST_SETS", 3)
    monkeypatch.setattr(forest, "DEPTHS", (3, 5))
    text = prose(random.Random(2), 3000)
    rows = [(i, f"{text} {i}", *[None] * 6) for i in range(12)]
    assert {r[2] for r in found(spark.createDataFrame(rows, SCHEMA))} == {0}


def test_odd_documents(odd_docs, no_docs):
    assert found(odd_docs, 5) == plain(odd_rows(), 5, 80)
    assert found(no_docs) == []
