"""A small hand-checked case read from CSV files, covering every cleaning rule.

The expected values were derived by hand from the cleaning and reporting
rules; each row comment says which rule it pins.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardlake.operators import reports
from cardlake.plans import batch_job
from cardlake.sources.tables import read_inputs

TRANSACTIONS_CSV = '''id,date,amount,mcc,errors
1,2024-03-01 09:15:00,$100.00,5411,
1,2024-03-02 09:30:00,$25.00,5411,
2,2024-03-01 09:45:00,$-40.00,5812,
3,2024-03-01 14:00:00,"$1,200.50",5411,
3,2024-03-02 14:30:00,1200.5,5411,
4,2024-03-01 10:00:00,$20.00,5812,Bad PIN
5,2024-03-02 09:05:00, -$60.00 ,5411,"  "
6,2024-03-02 11:00:00,$0.00,5411,
,2024-03-02 11:00:00,$5.00,5411,
7,2024-03-02 11:00:00,$5.00,,
8,2024-03-02 11:00:00,(5.00),5411,
9,not a date,$30.00,9999,
9,2024-03-02 23:59:59,$30.00,9999,
10,2024-03-02 14:10:00,$10.00,4111,None
11,2024-03-01 14:20:00,$15.00,5812,
11,2024-03-02 14:20:00,$15.00,5812,Timeout
12,2024-03-01 23:00:00,$-7.00,4111,
'''

MERCHANTS_CSV = '''mcc,Category,Business_Type
5411,Retail,Grocery
5812.0,Food," Restaurant "
4111,,Transit
9999.5,Other,Never Matched
oops,Other,Never Matched
'''

LABELS_CSV = '''id,Fraud_Status
1,Yes
2,No
3,No
5," Yes "
9,Yes
10,"  "
11,yes
x,Yes
'''

# Same content with a reordered header, an extra column and a quoted quote.
TRANSACTIONS_REORDERED_CSV = '''note,errors,mcc,amount,date,id
"said ""hi""",,5411,$100.00,2024-03-01 09:15:00,1
x,,5411,$25.00,2024-03-02 09:30:00,1
x,,5812,$-40.00,2024-03-01 09:45:00,2
x,,5411,"$1,200.50",2024-03-01 14:00:00,3
x,,5411,1200.5,2024-03-02 14:30:00,3
x,Bad PIN,5812,$20.00,2024-03-01 10:00:00,4
x,"  ",5411, -$60.00 ,2024-03-02 09:05:00,5
x,,5411,$0.00,2024-03-02 11:00:00,6
x,,5411,$5.00,2024-03-02 11:00:00,
x,,,$5.00,2024-03-02 11:00:00,7
x,,5411,(5.00),2024-03-02 11:00:00,8
x,,9999,$30.00,not a date,9
x,,9999,$30.00,2024-03-02 23:59:59,9
x,None,4111,$10.00,2024-03-02 14:10:00,10
x,,5812,$15.00,2024-03-01 14:20:00,11
x,Timeout,5812,$15.00,2024-03-02 14:20:00,11
x,,4111,$-7.00,2024-03-01 23:00:00,12
'''


def _write(folder, transactions=TRANSACTIONS_CSV):
    (folder / "card_transactions.csv").write_text(transactions)
    (folder / "merchant_codes.csv").write_text(MERCHANTS_CSV)
    (folder / "fraud_labels.csv").write_text(LABELS_CSV)
    return str(folder)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = _write(tmp_path_factory.mktemp("edge"))
    return batch_job.stages(read_inputs(spark, folder, fmt="csv"))


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_enriched_rows(run):
    rows = sorted(
        (r.id, r.date, r.amount, r.Category, r.Business_Type, r.Fraud_Status)
        for r in run.enriched.select("id", "date", "amount", "Category", "Business_Type", "Fraud_Status").collect()
    )
    assert rows == [
        (1, ts("2024-03-01 09:15:00"), Decimal("100.000000"), "Retail", "Grocery", "Yes"),
        (1, ts("2024-03-02 09:30:00"), Decimal("25.000000"), "Retail", "Grocery", "Yes"),  # same id, other amount
        (2, ts("2024-03-01 09:45:00"), Decimal("-40.000000"), "Food", "Restaurant", "No"),  # lookup key 5812.0
        (3, ts("2024-03-02 14:30:00"), Decimal("1200.500000"), "Retail", "Grocery", "No"),  # dedup on parsed amount
        (5, ts("2024-03-02 09:05:00"), Decimal("-60.000000"), "Retail", "Grocery", "Yes"),  # blank error, padding
        (9, None, Decimal("30.000000"), "Unknown", "Unknown", "Yes"),  # undated copy wins
        (10, ts("2024-03-02 14:10:00"), Decimal("10.000000"), "Unknown", "Transit", "Unknown"),  # None is null
        (11, ts("2024-03-01 14:20:00"), Decimal("15.000000"), "Food", "Restaurant", "yes"),  # errored copy ignored
        (12, ts("2024-03-01 23:00:00"), Decimal("-7.000000"), "Unknown", "Transit", "Unknown"),  # no label row
    ]


def test_summaries(run):
    assert tuple(reports.merging_summary(run.enriched).first()) == (9, 3, 6, 4, 2, 2, 4, 2, 2, 1)
    assert tuple(reports.transaction_counts(run.enriched).first()) == (9, 3, 6, 4, 2, 2)
    assert tuple(reports.business_type_counts(run.enriched).first()) == (4, 2, 2, 1)


def test_reports(run):
    e = run.enriched
    assert [tuple(r) for r in reports.avg_amount_by_date(e).collect()] == [
        (dt.date(2024, 3, 1), 17.0), (dt.date(2024, 3, 2), 293.875)]
    assert [tuple(r) for r in reports.fraud_rate_by_hour(e).collect()] == [
        (9, 4, 3, 75.0), (14, 3, 0, 0.0), (23, 1, 0, 0.0)]
    assert [tuple(r) for r in reports.fraud_status_distribution(e).collect()] == [
        ("Yes", 4, 50.0, "Fraud"), ("No", 2, 25.0, "Legitimate"), ("Unknown", 2, 25.0, "Unknown")]
    assert [tuple(r) for r in reports.fraud_status_report(e).collect()] == [
        ("Fraud", 4, 50.0), ("Legitimate", 2, 25.0), ("Unknown", 2, 25.0)]
    assert [tuple(r) for r in reports.debit_credit_counts(e).collect()] == [("Yes", 1, 3), ("No", 1, 1), ("Unknown", 1, 1)]
    assert [tuple(r) for r in reports.debit_credit_by_fraud_status(e).collect()] == [
        ("Yes", 1, 25.0, 3, 75.0), ("No", 1, 50.0, 1, 50.0), ("Unknown", 1, 50.0, 1, 50.0)]
    assert [tuple(r) for r in reports.top_business_types_by_fraud_amount(e).collect()] == [
        ("Grocery", 185.0), ("Unknown", 30.0)]
    assert [tuple(r) for r in reports.odd_fraud_statuses(e).collect()] == [("yes", 1)]


def test_reordered_header_and_extra_columns(spark, tmp_path):
    folder = _write(tmp_path, TRANSACTIONS_REORDERED_CSV)
    other = batch_job.stages(read_inputs(spark, folder, fmt="csv"))
    assert tuple(reports.merging_summary(other.enriched).first()) == (9, 3, 6, 4, 2, 2, 4, 2, 2, 1)
    notes = {r.note for r in other.clean.select("note").collect()}
    assert 'said "hi"' in notes
