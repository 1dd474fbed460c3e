"""Apportionment against the plain method of highest quotients, and mixes near their targets."""

from __future__ import annotations

import random
from collections import defaultdict

from cardlake.llm import mixing
from tests.llm.conftest import odd_rows, prose


def plain_quotas(votes: list[int], seats: int) -> list[int]:
    won = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        i = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[i] += 1
    return won


def test_apportionment(spark):
    rng = random.Random(3)
    cases = [([rng.choice((0, 1, 5, 100, rng.randrange(1, 10_000))) for _ in range(rng.randrange(1, 12))], rng.randrange(0, 60)) for _ in range(60)]
    rows = [(g, i, v, seats) for g, (votes, seats) in enumerate(cases) for i, v in enumerate(votes)]
    got = mixing.apportion(spark.createDataFrame(rows, "g int, i int, v long, s int"), "g", "v", "s", "i").collect()
    quotas = {(r.g, r.i): r.quota for r in got}
    for g, (votes, seats) in enumerate(cases):
        assert [quotas[g, i] for i in range(len(votes))] == plain_quotas(votes, seats), (votes, seats)


def plain_targets(sizes: dict, weights: dict, total: float) -> dict:
    full: dict = {}
    while True:
        rest = [s for s in sizes if s not in full]
        left = total - sum(full.values())
        now = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        above = [s for s in rest if now[s] > 2 * sizes[s]]
        if not above:
            return full | now
        full |= {s: 2.0 * sizes[s] for s in above}


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2000)
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randrange(1, 300)), f"s{min(i % 9, 4)}" if i % 10 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for source in order:
        assert abs(targets[source] - want[source]) < 1e-6
        assert abs(taken[source] - want[source]) <= 50 * (2 + sizes[source] / 1000)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)


def test_odd_documents(odd_docs, no_docs):
    got = mixing.mix(odd_docs).collect()
    assert len(got) == len(odd_rows())
    assert all(r.taken == 0 for r in got if r.size == 0)
    taken = mixing.take_mix(odd_docs)
    assert taken.columns == odd_docs.columns and taken.count() > 0
    assert mixing.mix(no_docs).count() == 0 and mixing.take_mix(no_docs).count() == 0
