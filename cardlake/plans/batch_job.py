"""The batch job: three inputs to the enriched table and its reports.

``run_enrichment`` validates, cleans, enriches and writes the enriched
table; ``build_reports`` computes the seven published tables from one
enriched table; ``write_reports`` writes them.  All of it is one lazy plan
per output: scan, filter and parse, one shuffle by id to deduplicate, a
broadcast join to the merchant codes and a join to the labels, which alone
are shuffled for it.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import audit, reports
from cardlake.operators.cleaning import clean_by_id, clean_key_dates
from cardlake.operators.enrichment import enrich_transactions
from cardlake.plans.store import BucketStore
from cardlake.sources.sinks import read_committed, replace_table, saved, write_tables
from cardlake.sources.tables import (
    InputPaths,
    Inputs,
    check_no_clashes,
    load_fraud_labels,
    load_merchant_codes,
    load_transactions,
    read_inputs,
    read_raw,
)

# The clean table and its quarantine.
CLEANED_NAMES = ("clean", "rejected")

# The published tables, in the order the job reports them.
REPORT_NAMES = (
    "cleaning_summary",
    "merging_summary",
    "avg_amount_by_date",
    "fraud_rate_by_hour",
    "fraud_status_report",
    "debit_credit_by_fraud_status",
    "top_business_types_by_fraud_amount",
)

# Column holding each report row's key, for the long form; None for one-row summaries.
REPORT_KEYS = {
    "cleaning_summary": None,
    "merging_summary": None,
    "avg_amount_by_date": "date",
    "fraud_rate_by_hour": "hour",
    "fraud_status_report": "Fraud_Status",
    "debit_credit_by_fraud_status": "Fraud_Status",
    "top_business_types_by_fraud_amount": "Business_Type",
}


class Stages(NamedTuple):
    """Loaded inputs and the two derived tables of one run."""

    inputs: Inputs
    clean: DataFrame
    enriched: DataFrame


def stages(inputs: Inputs, date_pattern: str | None = None) -> Stages:
    """Clean and enrich loaded inputs (lazily)."""
    clean = clean_by_id(inputs.transactions, date_pattern)
    enriched = enrich_transactions(clean, inputs.merchant_codes, inputs.fraud_labels)
    return Stages(inputs, clean, enriched)


def stages_from(spark: SparkSession, folder: str, fmt: str = "parquet", date_pattern: str | None = None) -> Stages:
    """Read the three inputs in ``folder`` and plan cleaning and enrichment."""
    return stages(read_inputs(spark, folder, fmt), date_pattern)


def report_stages(inputs: Inputs, date_pattern: str | None = None) -> Stages:
    """Like ``stages``, narrowed to the columns the reports read.

    The clean table keeps only its key and date (``clean_key_dates``), and
    the enriched table adds the category, business type and fraud status.
    Reports over it equal reports over the full enriched table, but the
    scan reads five transaction columns and deduplication is an
    aggregation rather than a sort of whole records.
    """
    clean = clean_key_dates(inputs.transactions, date_pattern)
    enriched = enrich_transactions(clean, inputs.merchant_codes, inputs.fraud_labels)
    return Stages(inputs, clean, enriched)


def report_stages_from(spark: SparkSession, folder: str, fmt: str = "parquet",
                       date_pattern: str | None = None) -> Stages:
    """Read the three inputs in ``folder`` and plan the narrowed cleaning and enrichment."""
    return report_stages(read_inputs(spark, folder, fmt), date_pattern)


def validated_inputs(spark: SparkSession, paths: InputPaths, fmt: str = "parquet", **options: str) -> Inputs:
    """Read the raw inputs, check required and clashing columns, then load them."""
    raw = read_raw(spark, paths, fmt, **options)
    inputs = Inputs(
        load_transactions(raw["transactions"]), load_merchant_codes(raw["merchant_codes"]), load_fraud_labels(raw["fraud_labels"])
    )
    check_no_clashes(*raw.values())
    return inputs


def run_enrichment(spark: SparkSession, paths: InputPaths, output: str, fmt: str = "parquet",
                   date_pattern: str | None = None, output_fmt: str = "parquet", **options: str) -> DataFrame:
    """Validate, clean, enrich and write the enriched table to ``output``.

    The inputs may lie anywhere; ``options`` are those of Spark's reader for
    ``fmt``, such as ``multiLine`` for CSV with line breaks inside quotes.
    Further columns of the two lookups are kept.  The write is a new committed
    version of the table, so a rerun replaces the earlier output and a stopped
    run leaves nothing visible.  Returns the table as read back.
    """
    inputs = validated_inputs(spark, paths, fmt, **options)
    enriched = stages(inputs, date_pattern).enriched
    replace_table(enriched, output, output_fmt)
    return read_committed(spark, output, enriched.schema)


def write_cleaned(loaded: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and, beside it, the quarantine of all other records.

    Both become visible by one commit, so readers never see one without the
    other.  Returns the two as read back.
    """
    spark, store = loaded.sparkSession, BucketStore(output)
    before = store.latest(spark)
    tables = dict(zip(CLEANED_NAMES, audit.separated(loaded)))
    after = store.commit(spark, before, uuid.uuid4().hex, plain={
        name: (table.schema, store.write_plain(table, name)) for name, table in tables.items()
    })
    clean, rejected = (store.read(spark, after, name) for name in CLEANED_NAMES)
    return clean, rejected


def build_reports(run: Stages) -> dict[str, DataFrame]:
    """The two summaries and five reports, all from the same enriched rows.

    The clean and the enriched rows are each written to the shared folder once:
    the reports read the columns they need from there instead of repeating the
    deduplication and the joins, and a lost executor costs a re-read, not a
    recomputation.
    """
    clean = saved(run.clean, "clean")
    enriched = saved(enrich_transactions(clean, run.inputs.merchant_codes, run.inputs.fraud_labels), "enriched")
    return {
        "cleaning_summary": audit.cleaning_summary(run.inputs.transactions, clean),
        "merging_summary": reports.merging_summary(enriched),
        "avg_amount_by_date": reports.avg_amount_by_date(enriched),
        "fraud_rate_by_hour": reports.fraud_rate_by_hour(enriched),
        "fraud_status_report": reports.fraud_status_report(enriched),
        "debit_credit_by_fraud_status": reports.debit_credit_by_fraud_status(enriched),
        "top_business_types_by_fraud_amount": reports.top_business_types_by_fraud_amount(enriched),
    }


def long_form(name: str, report: DataFrame, key: str | None) -> DataFrame:
    """One row per report row and numeric column: report, row_key, metric, value."""
    numeric = [f.name for f in report.schema.fields if f.name != key and f.dataType.typeName() in
               ("long", "integer", "double", "decimal", "short", "byte", "float")]
    row_key = F.lit("") if key is None else F.col(key).cast("string")
    stacked = report.select(
        row_key.alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in numeric])).alias("cell"),
    )
    return stacked.select(F.lit(name).alias("report"), "row_key", "cell.metric", "cell.value")


def reports_long(tables: dict[str, DataFrame]) -> DataFrame:
    """All published tables in one long table."""
    parts = [long_form(name, tables[name], REPORT_KEYS[name]) for name in REPORT_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_reports(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the seven tables under ``folder`` and count each one read back."""
    write_tables({name: tables[name] for name in REPORT_NAMES}, folder)
    spark = next(iter(tables.values())).sparkSession
    counts = [
        read_committed(spark, f"{folder.rstrip('/')}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        for name in REPORT_NAMES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
