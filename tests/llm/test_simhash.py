"""SimHash fingerprints and groups against a plain version over all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from cardlake.llm import simhash
from tests.llm.conftest import odd_rows


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, radius: int = 2) -> dict:
    """Smallest reachable key by union over all pairs."""
    root = {k: k for k in prints}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {k: top(k) for k in prints}


def test_masks_leave_out_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for i, j in combinations(range(64), 2):
        assert any(not (m >> i & 1 or m >> j & 1) for m in masks)


def test_odd_documents(spark, odd_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    rows = odd_rows()
    assert len(got) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    want = groups(prints)
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint % 2**64 == prints[r.doc_id]
            assert r.component_id == want[r.doc_id]


def test_links_join_exactly_what_is_near(spark):
    rng = random.Random(5)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice((1, 1, 2, 9))):
            values.append(value)
            for _ in range(rng.choice((1, 2, 3))):
                value ^= 1 << rng.randrange(64)
    values = sorted(set(values))
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long"), 2)
    found = {r.node: r.root for r in simhash.connected(links, "a", "b").collect()}
    want = groups({v: v for v in values})
    for a, b in combinations(values, 2):
        same = found.get(signed[a], signed[a]) == found.get(signed[b], signed[b])
        assert same == (want[a] == want[b])


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    prints = {r[0]: plain_fingerprint(r[1]) for r in odd_rows() if r[0] is not None}
    assert sorted(i for i in ids if i is not None) == sorted(set(groups(prints).values()))
    assert ids.count(None) == 1  # the null text goes with the empty one, the other is alone
    assert simhash.drop_near_duplicates(no_docs).count() == 0
