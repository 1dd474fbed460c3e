"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from cardlake.llm import pieces
from tests.llm.conftest import odd_rows

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs a SentencePiece model in TOKENIZER_DIR")


@pytest.mark.parametrize("piece", [1 << 20, 50])
def test_ids_equal_the_library(monkeypatch, piece):
    monkeypatch.setattr(pieces, "PIECE", piece)
    rng = random.Random(2)
    texts = ["".join(rng.choice("aeinrst  hoLd.▁,\n") for _ in range(200)) for _ in range(200)]
    texts += ["", " ", " " * 300 + "x", "a" * 500, "語🙂é" * 20, "<0x0A> </s> <unk>", "\x00\t x"] + [r[1] or "" for r in odd_rows()[:12]]
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    assert pieces.PieceModel.load(PATH).encode(texts).to_pylist() == library.encode(texts)


def test_round_trip(odd_docs, no_docs):
    model = pieces.PieceModel.load(PATH)
    for docs, n in ((odd_docs, len(odd_rows())), (no_docs, 0)):
        coded = docs.select("text", pieces.encoded(F.col("text"), model).alias("ids"))
        back = coded.select("text", pieces.decoded(F.col("ids"), model).alias("back")).collect()
        assert len(back) == n and all(r.back == (r.text or "") for r in back)
