"""Token alignment against a plain version that reads both tokenizers' own output."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardlake.llm import alignment
from tests.llm.conftest import odd_rows


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    """Every figure from all pairs of tokens that share a group."""
    byte_level, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    sign = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    found, counts = [], Counter()
    for text in texts:
        links, groups, a, b = [], [], [], []
        if text:
            whole = (" " + text).encode()
            a = [(i, bytes(sign[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
            b = [
                (i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
                for i in pieces.encode(text) for p in (pieces.id_to_piece(i),)
            ]
            if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
                a = b = []
        rest, start, ends = [list(a), list(b)], 0, [set(), set()]
        for side, tokens in enumerate((a, b)):
            at = 0
            for _, t in tokens:
                at += len(t)
                ends[side].add(at)
        for end in sorted(ends[0] & ends[1]):
            group = []
            for tokens in rest:
                size, some = start, []
                while size < end:
                    i, t = tokens.pop(0)
                    size += len(t)
                    some.append(i)
                group.append(some)
            start = end
            groups.append("|".join(",".join(map(str, g)) for g in group))
            links += [(x, y) for x in group[0] for y in group[1]]
        counts.update(set(links))
        found.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
         sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


def test_figures_equal_a_plain_version(spark, monkeypatch, odd_docs, no_docs, files):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 500)
    more = ["<|endoftext|> is text here, </s> too", "a▁b", "▁", " ", "  two  spaces\t\n", "x" * 3000, "\0 null", "naïve — “quotes” 12345", "it's"]
    rows = [(r[0], r[1]) for r in odd_rows() if len(r[1] or "") < 50_000]
    rows += [(100 + i, t) for i, t in enumerate(more)]
    sides = alignment.ByteTokens.load(files[0]), alignment.MarkedPieces.load(files[1])
    got = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), *sides).collect()
    want = [(r[0], *w) for r, w in zip(rows, plain([r[1] for r in rows], files))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert alignment.align_tokens(odd_docs, *sides).count() == len(odd_rows())
    assert alignment.align_tokens(no_docs, *sides).count() == 0
