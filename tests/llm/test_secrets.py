"""Secrets among other long strings; all keys and tokens here are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardlake.llm import secrets
from tests.llm.conftest import odd_rows, prose


def rows(rng: random.Random, n: int) -> list[tuple]:
    out = []
    for i in range(n):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        middle = [f'token = "{key}"', "pralongrilquendulbencorhul", "4000123412341234", f"commit {key} merged", ""][i % 5]
        out.append((i, f"{prose(rng, 20)} {middle} {prose(rng, 9)}", "en", f"repo/src{i % 4}", 0))
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_secrets_are_found_and_masked(spark):
    data = rows(random.Random(6), 200)
    docs = spark.createDataFrame(data, SCHEMA)
    found = {r.doc_id for r in secrets.find_secrets(docs).collect()}
    assert {i for i in range(200) if i % 5 == 0} <= found
    assert not any(i % 5 in (1, 2, 4) for i in found)
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert len(masked) == 200
    assert 'token = "[SECRET]"' in masked[0].text and masked[0].n_chars == len(masked[0].text)
    assert masked[1].text == data[1][1]


def test_labelled_findings_decide(spark):
    docs = spark.createDataFrame(rows(random.Random(6), 200), SCHEMA)
    found = secrets.candidates(docs)
    labelled = found.withColumn("label", F.col("before").rlike("commit").cast("int"))
    got = {r.doc_id % 5 for r in secrets.find_secrets(docs, labelled).collect()}
    assert got == {3}


def test_odd_documents(odd_docs, no_docs):
    assert secrets.mask_secrets(odd_docs).columns == odd_docs.columns
    assert secrets.mask_secrets(odd_docs).count() == len(odd_rows())
    assert secrets.find_secrets(no_docs).count() == 0


def test_no_python_in_the_plan(odd_docs):
    plan = secrets.find_secrets(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_an_example_domain_nearby_does_not_make_a_secret_a_stand_in(spark):
    # Made-up credential next to a made-up address.
    docs = spark.createDataFrame(
        [(1, 'write to ann@mail.example.com token = "9f3a71c05be2d84461aa" now', "src")], "doc_id long, text string, source string"
    )
    found = secrets.described(secrets.candidates(docs), [])
    assert [r["label"] for r in secrets.starter_findings(found).collect()] == [1.0]


def test_values_assigned_to_a_credentials_name_are_candidates(spark):
    # Made-up passwords.
    cases = {
        'db password = "hX7#kq!2" here': "hX7#kq!2",
        "my password: q9$Lm2xT. Then more": "q9$Lm2xT",
        "{'api_key': 'a b\\'c 12'}": "a b\\'c 12",
        'set PWD="kJ8#mmQ2!vvR5%ttY9&ww" now': "kJ8#mmQ2!vvR5%ttY9&ww",
        "Authorization: Bearer x1.y2-z3 sent": "x1.y2-z3",
        'password = "" and user = "ann"': None,
        "the secret of std::auth::login": None,
    }
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(cases)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secrets.candidates(docs).collect()}
    assert [found[i].value if i in found else None for i in range(len(cases))] == list(cases.values())
    assert (found[0].before, found[0].after) == ('db password = "', "here")


def test_short_passwords_are_masked(spark):
    # Passwords and keys are made up for the test.
    rng = random.Random(7)
    data = rows(rng, 200)
    for i in range(200, 260):
        word = "".join(rng.choice("abcdefgh") + rng.choice("23456789") + rng.choice("#!$%") for _ in range(3 + i % 4))
        data.append((i, f'{prose(rng, 20)} password = "{word}" {prose(rng, 9)} x{word[:2]}', "en", "repo/src1", 0))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(spark.createDataFrame(data, SCHEMA)).collect()}
    assert all('password = "[SECRET]"' in masked[i] for i in range(200, 260))
    assert all(masked[i] == data[i][1] for i in range(200) if i % 5 in (1, 2, 4))
