"""Identifiers of known form against plain patterns, and patterns learned from their surroundings."""

from __future__ import annotations

import random
import re

from cardlake.llm import personal
from tests.llm.conftest import odd_rows

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(digits[::-1])]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            good = (
                True,
                all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                14 <= len(digits) <= 19 and luhn(digits),
                10 <= len(digits) <= 15,
            )[kind]
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_known_forms_as_plain_patterns_find_them():
    rng = random.Random(4)
    pieces = ["4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-0199", "a.b@c.d", "@", "x@y", "@a.bc", "1.2.3.4", "300.1.1.1",
              "0001.2.3.4.5.6.7.8", "+", "12", " ", "-", "é", ".", "\n", "  ", "(", "name", "+44 20 7946 0958", "a@b.c@d.e"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 9)))
        assert personal.by_form(text) == plain(text), text


def test_long_runs_take_no_time():
    assert personal.by_form("a" * 300_000 + "@" + "1" * 300_000) == []


def test_patterns_learned_from_seeds_find_other_forms(spark):
    # Names, addresses and numbers are made up for the test.
    seen = [(i, f"Some text. Please write to: user{i}@mail.example today.") for i in range(20)]
    new = [(50, "Words here. Please write to: jo90210 at home today."), (51, "Nothing follows 1234567 here."), (52, None), (53, "It ends with 1234567"), (54, "7654321 starts it"), (55, "55512345")]
    got = {r.doc_id: r for r in personal.find_personal_data(spark.createDataFrame(seen + new, "doc_id long, text string")).collect()}
    at = new[0][1].index("jo90210")
    assert [tuple(s) for s in got[50].spans] == [(at, 0, at + 7)] and got[50].seeds == []
    assert got[51].spans == [] and got[52].spans == []
    assert all(got[i].spans == got[i].seeds and len(got[i].seeds) == 1 for i in range(20))


def test_odd_documents(odd_docs, no_docs):
    assert personal.find_personal_data(odd_docs).count() == len(odd_rows())
    assert personal.find_personal_data(no_docs).count() == 0


def test_numbers_in_groups_are_one_candidate():
    # Numbers are made up for the test.
    cases = {
        "call 555 123 4567 now": ["555 123 4567"],
        "Tel:(555) 123-4567.": ["(555) 123-4567"],
        "account 1234 5678 9012, thanks": ["1234 5678 9012"],
        "to DE44 5001 0517 5407 3249 31 today": ["DE44 5001 0517 5407 3249 31"],
        "both 12345678 87654321 count": ["12345678", "87654321"],
        "555 123 4567 4111111111111111": ["555 123 4567", "4111111111111111"],
        "555 1234 190.137.223.204": ["555 1234"],
        "jo90210 55 1234": ["jo90210", "55 1234"],
        "in 12 of 34 cases, 5 6 7": [],
        " ".join(map(str, range(100, 140))) + " 1234567": ["1234567"],
        "mail a1@b 555 1234": ["a1@b", "555 1234"],
    }
    for text, want in cases.items():
        found = [text[s:e] for s, e in personal._like_identifiers(text, personal.by_form(text))]
        assert found == want, text


def test_trusted_words_mark_numbers_in_groups(spark):
    # Numbers are made up for the test.
    texts = [f"Some text. Please call us: +1 555 010 {1000 + i} today." for i in range(20)] + ["Please call us: 555 123 4567 today."]
    got = {r.doc_id: r for r in personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    at = texts[20].index("555")
    assert [tuple(s) for s in got[20].spans] == [(at, 3, at + 12)] and got[20].seeds == []
