"""Batch-by-batch maintenance must end where one pass over everything ends."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cardlake.operators.cleaning import clean_transactions
from cardlake.operators.enrichment import enrich_transactions
from cardlake.plans import batch_job, incremental
from cardlake.sources.sinks import read_committed, replace_table
from cardlake.sources.tables import load_fraud_labels, load_transactions, paths_in, read_inputs

BUCKETS = 4


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0
    assert b.select(*a.columns).exceptAll(a).count() == 0


def _pieces(spark, path, n):
    """Consecutive runs of rows in file order."""
    pdf = pd.read_parquet(path)
    size = -(-len(pdf) // n)
    schema = spark.read.parquet(path).schema
    return [spark.createDataFrame(pdf.iloc[i:i + size], schema) for i in range(0, len(pdf), size)]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def whole(spark, folder):
    return batch_job.stages_from(spark, folder)


def _named(batches):
    return {f"day-{i}": b for i, b in enumerate(batches)}


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_late_labels_equal_enriching_everything(spark, folder, whole):
    inputs = whole.inputs
    empty = spark.createDataFrame([], inputs.fraud_labels.schema)
    unlabelled = enrich_transactions(whole.clean, inputs.merchant_codes, empty)
    assert unlabelled.where(F.col("Fraud_Status") != "Unknown").count() == 0
    batches = [load_fraud_labels(b) for b in _pieces(spark, f"{folder}/fraud_labels.parquet", 3)]
    result = incremental.apply_label_batches(spark, _root(), unlabelled, _named(batches), BUCKETS)
    _same(whole.enriched, result)


def test_refreshed_reports_equal_full_reports(spark, folder, whole):
    batches = [load_transactions(b) for b in _pieces(spark, f"{folder}/card_transactions.parquet", 3)]
    root, out = _root(), _root()
    counts = incremental.refresh_reports(spark, root, out, _named(batches), whole.inputs.merchant_codes,
                                         whole.inputs.fraud_labels, BUCKETS)
    full = batch_job.build_reports(whole)
    for name in batch_job.REPORT_NAMES:
        _same(full[name], read_committed(spark, f"{out}/{name}"))
    assert {r.report: r.rows for r in counts.collect()} == {n: full[n].count() for n in batch_job.REPORT_NAMES}


def test_run_enrichment_is_idempotent_and_atomic(spark, folder, whole):
    out = _root() + "/enriched"
    first = batch_job.run_enrichment(spark, paths_in(folder), out)
    _same(whole.enriched, first)
    # Files of a run that stopped before committing are never read.
    whole.enriched.limit(5).write.parquet(f"{out}/runs/stopped-run")
    second = batch_job.run_enrichment(spark, paths_in(folder), out)
    _same(whole.enriched, second)
    _same(whole.enriched, read_committed(spark, out))


def test_write_reports_replaces_tables(spark, whole):
    out = _root()
    tables = batch_job.build_reports(whole)
    batch_job.write_reports(tables, out)
    counts = batch_job.write_reports(tables, out)
    assert {r.report: r.rows for r in counts.collect()} == {n: tables[n].count() for n in batch_job.REPORT_NAMES}
    assert dict(read_committed(spark, f"{out}/avg_amount_by_date").dtypes)["date"] == "date"


def test_replace_table_reads_newest(spark):
    path = _root() + "/t"
    replace_table(spark.range(3), path)
    replace_table(spark.range(5), path)
    assert read_committed(spark, path).count() == 5


def _records(spark, *ids, amount="$5.00"):
    """Made-up raw records, one per id."""
    rows = [(str(i), "2024-03-01 09:15:00", amount, "5411", None) for i in ids]
    return load_transactions(spark.createDataFrame(rows, "id string, date string, amount string, mcc string, errors string"))


def test_second_call_adds_and_old_batches_are_remembered(spark):
    root = _root()
    incremental.upsert_batches(spark, root, {"monday": _records(spark, 1, 2)}, 4)
    result = incremental.upsert_batches(spark, root, {"tuesday": _records(spark, 3)}, 9)
    assert sorted(r.id for r in result.collect()) == [1, 2, 3]
    log = spark.createDataFrame([(-i, f"old-{i}", "{}") for i in range(2000)], "version bigint, batch_id string, snapshot string")
    log.write.mode("append").parquet(f"{root}/commits")
    again = incremental.upsert_batches(spark, root, {"old-1999": _records(spark, 7), "monday": _records(spark, 8)})
    assert sorted(r.id for r in again.collect()) == [1, 2, 3]


def test_csv_tables_keep_their_header(spark):
    path = _root() + "/t"
    replace_table(spark.sql("select 1 as id, 'a \"b\", c' as name"), path, "csv")
    assert [r.asDict() for r in read_committed(spark, path).collect()] == [{"id": "1", "name": 'a "b", c'}]


def test_csv_tables_are_stored_compressed(spark):
    path = _root() + "/t"
    replace_table(spark.range(20_000).selectExpr("id", "'a\nb' as name"), path, "csv")
    table = read_committed(spark, path)
    assert table.where("name = 'a\nb'").count() == 20_000
    assert all(file.endswith(".csv.gz") for file in table.inputFiles())
