"""The queries over a folder of tables, and the chain from documents to token ids, on rows with nulls and repeats."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

import corpus_pipeline
from cardlake.llm import personal, queries
from tests.llm.conftest import SCHEMA, odd_rows, prose
from tests.llm.test_personal import plain


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables; names, addresses and numbers are made up for the test."""
    path, rng = str(tmp_path_factory.mktemp("tables")), random.Random(6)
    found = ["", "mail a.b@c.example or x@y.example", "from 10.0.0.1", "card 4111 1111 1111 1111", "call +1 (555) 010-0199, +44 20 7946 0958"]
    rows = [(1000 + i, f"{prose(rng, 60)} {found[i % 5]} {prose(rng, 9)}", "en", f"s{i % 4}", 1, "k", i, 1) for i in range(60)]
    rows += [r for r in odd_rows() if r[0] is not None]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(1000 + i, int(i % 3 > 0), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_personal_data_is_counted_by_kind(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.personal_data(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    seen = set()
    for row in rows:
        spans = plain(texts[row.doc_id])
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        listed = ",".join(f"{personal.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert row.base_sha256 == sha256(listed.encode()).hexdigest()
        seen.add(tuple(counts))
    assert {(2, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 2)} <= seen


def test_chain_from_documents_to_token_ids(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "source", "pieces", "n_pieces"]
    rows = got.collect()
    assert rows and all(len(r.pieces) == r.n_pieces for r in rows)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
