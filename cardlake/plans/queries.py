"""Every batch query as a function of ``(spark, folder)``.

``folder`` holds the three inputs as ``card_transactions``,
``merchant_codes`` and ``fraud_labels`` Parquet tables.  Each function
returns a lazy DataFrame over the whole of them.  Queries that write
tables put them in a fresh folder inside the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import (
    approx, card_sequences, cleaning, comparison, distinct_cards, enrichment, exposure, fraud_onset, reports,
    risk_spread, velocity,
)
from cardlake.plans import batch_job
from cardlake.sources import tables
from cardlake.sources.sinks import new_work_folder, read_committed, replace_table

# Month/day/year transaction times, for feeds not written in ISO form.
US_DATE_PATTERN = "MM/dd/yyyy HH:mm"
# The card holder, a company, whose deletion request is carried out.
ERASED_HOLDER = 700_001
# A year, a season over its end, and a single day.
CARD_PERIODS = [(date(2023, 1, 1), date(2023, 12, 31)), (date(2023, 11, 24), date(2024, 1, 7)), (date(2024, 2, 29), date(2024, 2, 29))]
# Transactions before this time are those that a fraud model was trained on.
MODEL_TRAINED = datetime(2024, 1, 1)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return batch_job.stages_from(spark, folder).enriched


def _report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows narrowed to key, date, amount and the three attributes."""
    return batch_job.report_stages_from(spark, folder).enriched


def _clean_and_labels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The clean table, arranged for a join by id, and the labels."""
    run = batch_job.stages_from(spark, folder)
    return run.clean, run.inputs.fraud_labels


# --- Loading ---------------------------------------------------------------

def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed by column name with null tokens turned into nulls."""
    return tables.load_transactions(tables.read_table(spark, tables.input_path(folder, "transactions")))


def load_merchant_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant code list with ``mcc`` coerced to an exact integer."""
    return tables.load_merchant_codes(tables.read_table(spark, tables.input_path(folder, "merchant_codes")))


def load_fraud_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud label list with ``id`` coerced to an exact integer."""
    return tables.load_fraud_labels(tables.read_table(spark, tables.input_path(folder, "fraud_labels")))


# --- Cleaning steps --------------------------------------------------------

def coerce_transaction_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed with ``id`` and ``mcc`` as exact integers (junk becomes null)."""
    return cleaning.coerce_keys(load_transactions(spark, folder))


def drop_errored(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that carry no error message."""
    return cleaning.drop_errored(load_transactions(spark, folder))


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed with ``amount`` as a signed decimal."""
    return cleaning.parse_amount(load_transactions(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose id, merchant code and amount are all readable."""
    loaded = load_transactions(spark, folder)
    return cleaning.drop_incomplete(cleaning.coerce_keys(cleaning.parse_amount(loaded)))


def drop_zero_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose parsed amount is present and not zero."""
    return cleaning.drop_zero_amount(cleaning.parse_amount(load_transactions(spark, folder)))


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed with ISO ``date`` text as a timestamp without zone."""
    return cleaning.parse_date(load_transactions(spark, folder))


def parse_date_with_format(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed with ``date`` read as month/day/year hour:minute."""
    return cleaning.parse_date(load_transactions(spark, folder), pattern=US_DATE_PATTERN)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    loaded = load_transactions(spark, folder)
    return cleaning.parse_date(cleaning.coerce_keys(cleaning.parse_amount(loaded)))


def keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One record per (id, mcc, amount), latest date, an undated copy winning."""
    return cleaning.keep_latest(_typed(spark, folder))


def keep_latest_dated(spark: SparkSession, folder: str) -> DataFrame:
    """One record per (id, mcc, amount), latest date, a dated copy winning."""
    return cleaning.keep_latest(_typed(spark, folder), undated_wins=False)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning chain."""
    return cleaning.clean_transactions(load_transactions(spark, folder))


def classify_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean record labelled Debit or Credit."""
    return cleaning.classify_payment(clean_transactions(spark, folder)).select("id", "mcc", "amount", "payment_type")


# --- Enrichment ------------------------------------------------------------

def join_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records with raw merchant attributes."""
    run = batch_job.stages_from(spark, folder)
    return enrichment.join_merchants(run.clean, run.inputs.merchant_codes)


def join_fraud_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records with the raw fraud status."""
    run = batch_job.stages_from(spark, folder)
    return enrichment.join_fraud_labels(run.clean, run.inputs.fraud_labels)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records with category, business type and fraud status."""
    return _enriched(spark, folder)


def run_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, clean, enrich and write the enriched table; read it back."""
    return batch_job.run_enrichment(spark, tables.paths_in(folder), new_work_folder(spark, "enriched"))


# --- Summaries and reports -------------------------------------------------


def merging_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ten counts describing the enriched table."""
    return reports.merging_summary(_report_rows(spark, folder))


def transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows in total, by sign and by standard status."""
    return reports.transaction_counts(_report_rows(spark, folder))


def business_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct business types overall and per standard status."""
    return reports.business_type_counts(_report_rows(spark, folder))


def avg_amount_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Mean signed amount per calendar date."""
    return reports.avg_amount_by_date(_report_rows(spark, folder))


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage per hour of day."""
    return reports.fraud_rate_by_hour(_report_rows(spark, folder))


def fraud_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of Yes, No and Unknown."""
    return reports.fraud_status_distribution(_report_rows(spark, folder))


def fraud_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """The status distribution in published form."""
    return reports.fraud_status_report(_report_rows(spark, folder))


def debit_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Status by payment type cross-tab."""
    return reports.debit_credit_counts(_report_rows(spark, folder))


def debit_credit_by_fraud_status(spark: SparkSession, folder: str) -> DataFrame:
    """Debit and credit counts and shares per status."""
    return reports.debit_credit_by_fraud_status(_report_rows(spark, folder))


def top_business_types_by_fraud_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Five business types with the largest fraudulent amount."""
    return reports.top_business_types_by_fraud_amount(_report_rows(spark, folder))


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All seven published tables in one long table."""
    return batch_job.reports_long(batch_job.build_reports(batch_job.report_stages_from(spark, folder)))


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven published tables and count each one read back."""
    published = batch_job.build_reports(batch_job.report_stages_from(spark, folder))
    return batch_job.write_reports(published, new_work_folder(spark, "reports"))


def fraud_rate_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage per calendar date."""
    return reports.fraud_rate_by_date(_report_rows(spark, folder))


def fraud_rate_by_business_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage per business type."""
    return reports.fraud_rate_by_business_type(_report_rows(spark, folder))


def fraud_rate_by_payment_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage and fraudulent amount per payment channel."""
    return reports.fraud_rate_by_payment_channel(_enriched(spark, folder))


def fraud_rate_by_merchant_state(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage per merchant state, online purchases as a null state."""
    return reports.fraud_rate_by_merchant_state(_enriched(spark, folder))


def repeat_fraud_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards hit by fraud more than once, with count, first and last date and amount."""
    return reports.repeat_fraud_cards(_enriched(spark, folder))


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean transaction with its card's activity over the hour and the day up to it."""
    return velocity.card_velocity(clean_transactions(spark, folder))


def _enriched_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.enrich_transactions(
        card_velocity(spark, folder), load_merchant_codes(spark, folder), load_fraud_labels(spark, folder))


def fraud_rate_by_card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage by the card's number of transactions in the hour up to each one."""
    return reports.fraud_rate_by_card_velocity(_enriched_velocity(spark, folder))


def fraud_rate_by_card_amount_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage by band of the card's absolute amount in the hour up to each transaction."""
    return reports.fraud_rate_by_card_amount_velocity(_enriched_velocity(spark, folder))


def merchants_before_first_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants at which cards were used in the 30 days before their first fraud."""
    return exposure.merchants_before_first_fraud(*_clean_and_labels(spark, folder))


def impossible_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Cards used in person in two states within an hour."""
    return card_sequences.impossible_journeys(clean_transactions(spark, folder))


def card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's uses in sessions that an hour of quiet separates."""
    return card_sequences.card_sessions(*_clean_and_labels(spark, folder))


def card_testing_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Large payments that directly follow several tiny ones on the same card."""
    return card_sequences.card_testing_sequences(clean_transactions(spark, folder))


def merchant_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, the period in which fraud exceeds its usual share the most."""
    return fraud_onset.merchant_change_points(_enriched(spark, folder))


def time_to_first_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cards still free of fraud by days since their first use."""
    return fraud_onset.time_to_first_fraud(*_clean_and_labels(spark, folder))


def merchant_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants by fraud risk that spreads along shared cards."""
    return risk_spread.merchant_risk_spread(*_clean_and_labels(spark, folder))


def distinct_cards_by_merchant_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cards per merchant in several periods, from daily sketches that are stored first."""
    store = new_work_folder(spark, "daily-cards")
    replace_table(distinct_cards.daily_card_sketches(clean_transactions(spark, folder)), store)
    return distinct_cards.distinct_cards(read_committed(spark, store), CARD_PERIODS)


def fraud_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud by state, channel and category with every subtotal."""
    return reports.fraud_cube(_enriched(spark, folder))


def fraud_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage and amount per merchant category."""
    return reports.fraud_rate_by_category(_report_rows(spark, folder))


def fraud_amount_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Fraudulent count and amount per calendar date."""
    return reports.fraud_amount_by_date(_report_rows(spark, folder))


def avg_amount_by_date_and_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean amount per calendar date and payment type."""
    return reports.avg_amount_by_date_and_payment_type(_report_rows(spark, folder))


def fraud_rate_by_hour_and_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage per hour of day and payment type."""
    return reports.fraud_rate_by_hour_and_payment_type(_report_rows(spark, folder))


def debit_credit_by_business_type(spark: SparkSession, folder: str) -> DataFrame:
    """Debit and credit counts and shares per business type."""
    return reports.debit_credit_by_business_type(_report_rows(spark, folder))


def monthly_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, total, fraud count, rate and amount per month."""
    return reports.monthly_fraud_summary(_report_rows(spark, folder))


def top_business_types_by_fraud_count(spark: SparkSession, folder: str) -> DataFrame:
    """Five business types with the most fraudulent rows."""
    return reports.top_business_types_by_fraud_count(_report_rows(spark, folder))


def top_categories_by_fraud_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Five categories with the largest fraudulent amount."""
    return reports.top_categories_by_fraud_amount(_report_rows(spark, folder))


def top_business_types_by_fraud_amount_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, five business types with the largest fraudulent amount."""
    return reports.top_business_types_by_fraud_amount_by_month(_report_rows(spark, folder))


def fraud_rate_by_weekday_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud percentage per weekday and hour of day."""
    return reports.fraud_rate_by_weekday_and_hour(_report_rows(spark, folder))


def status_by_business_type(spark: SparkSession, folder: str) -> DataFrame:
    """Status bucket counts per business type."""
    return reports.status_by_business_type(_report_rows(spark, folder))


def avg_amount_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean amount per hour of day."""
    return reports.avg_amount_by_hour(_report_rows(spark, folder))


def business_type_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total, mean, min and max amount per business type."""
    return reports.business_type_amount_stats(_report_rows(spark, folder))


def odd_fraud_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Non-standard fraud status texts in the enriched table."""
    return reports.odd_fraud_statuses(_report_rows(spark, folder))


# --- Audits ----------------------------------------------------------------

def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every record cleaning removes, with its reason, from the quarantine written beside the clean table."""
    output = new_work_folder(spark, "cleaned")
    return batch_job.write_cleaned(load_transactions(spark, folder), output)[1]


def compare_enrichment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows that change if dated copies of a payment win over undated ones."""
    inputs, output = tables.read_inputs(spark, folder), new_work_folder(spark, "compared")
    stored = []
    for name, undated_wins in (("before", True), ("after", False)):
        clean = cleaning.clean_by_id(inputs.transactions, undated_wins=undated_wins)
        replace_table(enrichment.enrich_transactions(clean, inputs.merchant_codes, inputs.fraud_labels), f"{output}/{name}")
        stored.append(read_committed(spark, f"{output}/{name}"))
    return comparison.differing_rows(*stored)


# --- Approximate reports ---------------------------------------------------

def approx_business_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct business types from HyperLogLog sketches."""
    return approx.approx_business_type_counts(_report_rows(spark, folder))


def approx_median_amount_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median amount per calendar date."""
    return approx.approx_median_amount_by_date(_report_rows(spark, folder))


def approx_amount_percentiles_by_business_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per business type."""
    return approx.approx_amount_percentiles_by_business_type(_report_rows(spark, folder))


# --- Fraud model -----------------------------------------------------------


def fraud_model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far recent transactions differ from those that a fraud model was trained on, column by column."""
    return comparison.input_drift(_enriched(spark, folder), MODEL_TRAINED)
