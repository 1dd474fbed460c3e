"""Rule-level cases: parsing, null tokens, ties, fan-out, empty inputs, validation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F


from cardlake.functions import parsing
from cardlake.operators import cleaning, reports
from cardlake.plans import batch_job
from cardlake.sources.tables import (
    Inputs,
    check_no_clashes,
    load_fraud_labels,
    load_merchant_codes,
    load_transactions,
)

TXN_SCHEMA = "id string, date string, amount string, mcc string, errors string"


def txns(spark, rows, schema=TXN_SCHEMA):
    return load_transactions(spark.createDataFrame(rows, schema))


def merchants(spark, rows):
    return load_merchant_codes(spark.createDataFrame(rows, "mcc string, Category string, Business_Type string"))


def labels(spark, rows):
    return load_fraud_labels(spark.createDataFrame(rows, "id string, Fraud_Status string"))


def enriched(spark, t_rows, m_rows=(("5411", "Retail", "Grocery"),), l_rows=(("1", "No"),)):
    run = batch_job.stages(Inputs(txns(spark, list(t_rows)), merchants(spark, list(m_rows)), labels(spark, list(l_rows))))
    return run


def test_null_tokens_match_exactly(spark):
    df = txns(spark, [("1", "2024-01-01 00:00:00", "$1", "5411", v) for v in ("NA", " NA ", "None", "none", "", "N/A", "OK")])
    errors = [r.errors for r in df.collect()]
    assert errors == [None, " NA ", None, "none", None, None, "OK"]
    kept = cleaning.drop_errored(df).count()
    assert kept == 4


@pytest.mark.parametrize("text,expected", [
    ("$-5", Decimal("-5")), ("-$5", Decimal("-5")), (" $5 ", Decimal("5")), ("1,2,3", Decimal("123")),
    ("1e3", Decimal("1000")), ("+3.00", Decimal("3")), ("$0.004", Decimal("0.004")), ("\t$74.93 ", Decimal("74.93")),
    ("(5.00)", None), ("USD 12.00", None), ("NaN", None), ("inf", None), ("12d", None), ("pending", None),
    ("0.0000005", Decimal("0.000001")),
])
def test_amount_parsing(spark, text, expected):
    got = cleaning.parse_amount(txns(spark, [("1", None, text, "1", None)])).first().amount
    assert got == expected


def test_amount_filters(spark):
    rows = [(str(i), "2024-01-01 00:00:00", a, "5411", None) for i, a in enumerate(
        ["NaN", "inf", "12d", "-0.00", "0.004", "1e3", "+3"], start=1)]
    clean = cleaning.clean_transactions(txns(spark, rows))
    assert sorted(r.id for r in clean.collect()) == [5, 6, 7]


@pytest.mark.parametrize("text,expected", [
    ("5411.0", 5411), (" 5411 ", 5411), ("9007199254740993", 9007199254740993), ("9100000000000001", 9100000000000001),
    ("abc", None), ("7.9", None), ("54 11", None), ("", None), (None, None), ("9223372036854775808", None),
])
def test_key_coercion(spark, text, expected):
    got = cleaning.coerce_keys(txns(spark, [(text, None, "$1", text, None)])).first()
    assert got.id == expected and got.mcc == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01 09:15:00", dt.datetime(2024, 3, 1, 9, 15)),
    ("2024-03-01T09:15:00", dt.datetime(2024, 3, 1, 9, 15)),
    ("2024-03-01 09:15:00+08:00", dt.datetime(2024, 3, 1, 9, 15)),
    ("2023-10-23 11:10:23Z", dt.datetime(2023, 10, 23, 11, 10, 23)),
    ("03/01/2024 09:15", None), ("not a date", None), ("0000-00-00 00:00:00", None), ("pending", None),
])
def test_iso_dates(spark, text, expected):
    assert cleaning.parse_date(txns(spark, [("1", text, "$1", "1", None)])).first().date == expected


def test_date_pattern(spark):
    df = txns(spark, [("1", "1/2/2024 0:01", "$1", "1", None), ("2", "2024-01-02 00:01:00", "$1", "1", None)])
    got = [r.date for r in cleaning.parse_date(df, pattern="M/d/yyyy H:mm").orderBy("id").collect()]
    assert got == [dt.datetime(2024, 1, 2, 0, 1), None]


def test_undated_copy_wins_unless_asked(spark):
    rows = [("9", "not a date", "$30", "9999", None), ("9", "2024-03-02 23:59:59", "$30", "9999", None)]
    df = cleaning.typed_candidates(txns(spark, rows))
    assert cleaning.keep_latest(df).first().date is None
    assert cleaning.keep_latest(df, undated_wins=False).first().date == dt.datetime(2024, 3, 2, 23, 59, 59)


def test_tied_duplicates_same_survivor_under_any_partitioning(spark):
    schema = TXN_SCHEMA + ", merchant_city string"
    rows = [("1", "2024-01-01 10:00:00", "$5", "5411", None, city) for city in ("Zeta", "Alpha", "Mid", "Beta")]
    df = txns(spark, rows, schema)
    survivors = {
        cleaning.clean_transactions(df.repartition(n)).first().merchant_city for n in (1, 2, 3, 4)
    }
    assert survivors == {"Alpha"}


def test_repeated_lookup_key_multiplies_rows(spark):
    run = enriched(
        spark,
        [("1", "2024-01-01 10:00:00", "$5", "5411", None)],
        m_rows=[("5411", "Retail", "Grocery"), ("5411.0", "Retail", "Grocery")],
        l_rows=[("1", "No"), ("1", "No"), ("x", "Yes")],
    )
    assert run.enriched.count() == 4
    assert run.clean.count() == 1


def test_empty_feed(spark):
    run = enriched(spark, [])
    e = run.enriched
    assert tuple(reports.merging_summary(e).first()) == (0,) * 10
    assert reports.avg_amount_by_date(e).count() == 0
    assert reports.fraud_rate_by_hour(e).count() == 0
    assert reports.debit_credit_counts(e).count() == 0
    assert reports.top_business_types_by_fraud_amount(e).count() == 0
    assert [tuple(r) for r in reports.fraud_status_distribution(e).collect()] == [
        ("Yes", 0, None, "Fraud"), ("No", 0, None, "Legitimate"), ("Unknown", 0, None, "Unknown")]


def test_no_fraud_labels(spark):
    run = enriched(spark, [("1", "2024-01-01 10:00:00", "$5", "5411", None)])
    e = run.enriched
    assert reports.top_business_types_by_fraud_amount(e).count() == 0
    assert reports.fraud_status_distribution(e).first()["count"] == 0
    assert [r.Fraud_Status for r in reports.debit_credit_counts(e).collect()] == ["No"]


def test_credits_only_keep_debit_columns(spark):
    run = enriched(spark, [("1", "2024-01-01 10:00:00", "$5", "5411", None)])
    assert [tuple(r) for r in reports.debit_credit_by_fraud_status(run.enriched).collect()] == [("No", 0, 0.0, 1, 100.0)]


def test_top_five_breaks_ties_by_name(spark):
    names = ["Fbt", "Ebt", "Dbt", "Cbt", "Bbt", "Abt"]
    m_rows = [(str(1000 + i), "Retail", n) for i, n in enumerate(names)]
    t_rows = [(str(i + 1), "2024-01-01 10:00:00", "$5", str(1000 + i), None) for i in range(6)]
    l_rows = [(str(i + 1), "Yes") for i in range(6)]
    run = enriched(spark, t_rows, m_rows, l_rows)
    top = [r.Business_Type for r in reports.top_business_types_by_fraud_amount(run.enriched).collect()]
    assert top == ["Abt", "Bbt", "Cbt", "Dbt", "Ebt"]


def test_missing_column_is_named(spark):
    with pytest.raises(ValueError, match="'errors'"):
        load_transactions(spark.createDataFrame([("1", "d", "a", "m")], "id string, date string, amount string, mcc string"))
    with pytest.raises(ValueError, match="'Business_Type'"):
        load_merchant_codes(spark.createDataFrame([("1", "c")], "mcc string, Category string"))
    with pytest.raises(ValueError, match="'Fraud_Status'"):
        load_fraud_labels(spark.createDataFrame([("1",)], "id string"))


def test_clashing_column_is_named(spark):
    t = spark.createDataFrame([("1", "d", "a", "m", None, "x")], TXN_SCHEMA + ", Category string")
    m = spark.createDataFrame([("1", "c", "b")], "mcc string, Category string, Business_Type string")
    lab = spark.createDataFrame([("1", "No")], "id string, Fraud_Status string")
    with pytest.raises(ValueError, match="'Category'"):
        check_no_clashes(t, m, lab)
    check_no_clashes(t.drop("Category"), m, lab)


def test_weekday_is_monday_first(spark):
    run = enriched(spark, [("1", "2024-03-04 10:00:00", "$5", "5411", None)])  # a Monday
    row = reports.fraud_rate_by_weekday_and_hour(run.enriched).first()
    assert (row.weekday, row.hour) == (1, 10)


def test_payment_type(spark):
    df = spark.createDataFrame([(Decimal("-1"),), (Decimal("2"),)], "amount decimal(24,6)")
    assert [r.payment_type for r in cleaning.classify_payment(df).collect()] == ["Debit", "Credit"]



def test_channel_and_state_rates_count_odd_statuses_in_totals_only(spark):
    schema = TXN_SCHEMA + ", use_chip string, merchant_state string"
    rows = [
        ("1", "2024-01-01 10:00:00", "$10", "5411", None, "Chip Transaction", "CA"),
        ("2", "2024-01-01 11:00:00", "-$4", "5411", None, "Chip Transaction", "CA"),
        ("3", "2024-01-02 12:00:00", "$7", "5411", None, "Online Transaction", None),
        ("4", "2024-01-02 13:00:00", "$1", "5411", None, "Online Transaction", None),
    ]
    run = batch_job.stages(Inputs(
        txns(spark, rows, schema),
        merchants(spark, [("5411", "Retail", "Grocery")]),
        labels(spark, [("1", "Yes"), ("2", "yes"), ("3", "Yes"), ("4", "No")]),
    ))
    channel = [tuple(r) for r in reports.fraud_rate_by_payment_channel(run.enriched).collect()]
    assert channel == [("Chip Transaction", 2, 1, 50.0, 10.0), ("Online Transaction", 2, 1, 50.0, 7.0)]
    state = [tuple(r) for r in reports.fraud_rate_by_merchant_state(run.enriched).collect()]
    assert state == [(None, 2, 1, 50.0), ("CA", 2, 1, 50.0)]


def test_card_velocity_crosses_midnight_and_keeps_undated(spark):
    from cardlake.operators.velocity import card_velocity

    rows = [
        (1, 5411, Decimal("10"), 7, dt.datetime(2024, 1, 1, 23, 30)),
        (2, 5411, Decimal("-4"), 7, dt.datetime(2024, 1, 2, 0, 15)),
        (3, 5411, Decimal("5"), 7, dt.datetime(2024, 1, 2, 0, 15)),
        (4, 5411, Decimal("1"), 7, dt.datetime(2024, 1, 2, 23, 45)),
        (5, 5411, Decimal("2"), 8, dt.datetime(2024, 1, 2, 0, 20)),
        (6, 5411, Decimal("3"), 7, None),
    ]
    clean = spark.createDataFrame(rows, "id long, mcc long, amount decimal(24,6), card_id long, date timestamp_ntz")
    got = {r.id: (r.txn_count_1h, r.amount_1h, r.txn_count_24h, r.amount_24h) for r in card_velocity(clean).collect()}
    assert got == {
        1: (1, Decimal("10"), 1, Decimal("10")),
        2: (3, Decimal("19"), 3, Decimal("19")),
        3: (3, Decimal("19"), 3, Decimal("19")),
        4: (1, Decimal("1"), 3, Decimal("10")),
        5: (1, Decimal("2"), 1, Decimal("2")),
        6: (None, None, None, None),
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_keep_their_wall_clock(spark, zone):
    from cardlake.functions.parsing import month_of, start_of_hour, timestamp_from_iso, timestamp_from_pattern

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2024-03-10 02:15:00", "2024-03-10T02:15:00+08:00", "2024", "2024-03", "2024-03-01", "2024-03-01 09:15:00 Europe/Paris"]
        read = spark.createDataFrame([(t,) for t in texts], "t string").select(timestamp_from_iso("t").cast("string").alias("d"))
        assert [r.d for r in read.collect()] == ["2024-03-10 02:15:00"] * 2 + [None] * 4
        one = spark.createDataFrame([("03/10/2024 02:15",)], "t string").select(timestamp_from_pattern("t", "MM/dd/yyyy HH:mm").alias("d"))
        got = one.select(F.col("d").cast("string"), start_of_hour("d").cast("string"), month_of("d")).first()
        assert tuple(got) == ("2024-03-10 02:15:00", "2024-03-10 02:00:00", "2024-03")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_control_characters_at_either_end_are_no_white_space(spark):
    # Deliberately corrupted texts, made up for this test.
    texts = ["5", " 5 ", "\x015", "5\x01", "$\x015", "$ 5", "$5,\x02", "\t5\n", " 5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(parsing.amount_from_text("t").cast("int"), parsing.whole_long_from_text("t")).collect()
    assert [r[0] for r in found] == [5, 5, None, None, None, 5, None, 5, 5]
    assert [r[1] for r in found] == [5, 5, None, None, None, None, None, 5, 5]
