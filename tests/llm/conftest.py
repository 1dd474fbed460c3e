"""A small table of documents with the oddities that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row long, label int"


def prose(rng: random.Random, words: int) -> str:
    """Invented words, some more frequent than others, in short sentences and lines."""
    stems = ["ar", "ben", "cor", "dul", "eft", "gim", "hul", "ost", "pra", "quen", "ril", "sav"]
    out = []
    for i in range(words):
        word = "".join(rng.choice(stems) for _ in range(rng.choice((1, 1, 2, 2, 3))))
        out.append(word + (".\n" if i % 37 == 36 else ". " if i % 11 == 10 else " "))
    return "".join(out).strip()


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, short and very long texts, copies and rows repeated whole.

    The columns after ``n_chars`` carry names that operators might use inside.
    """
    rng = random.Random(3)
    base = [prose(rng, n) for n in (120, 240, 80, 160, 90, 300)]
    texts = [
        *base, base[0], base[1] + " End.", base[3][:500] + " Tail " + prose(rng, 60), None, "", " \n\t ", "one", "two words",
        "é ü ß 語 🙂 " * 90, "a" * 1500, "ab " * 700, prose(rng, 30_000), base[4].upper(),
    ]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "k", i, 1) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, "no id here", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
