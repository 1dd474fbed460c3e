"""Limits, ties and midnight in the order of a card's uses, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from cardlake.operators import card_sequences
from cardlake.sources.sinks import saved

SCHEMA = ("id long, mcc long, amount decimal(24,6), card_id long, merchant_id long, date timestamp_ntz, merchant_state string, "
          "use_chip string")
START = datetime(2023, 1, 1, 22, 30)


def _clean(spark, rows: list[tuple]):
    """Rows of (id, minutes after the start or None, amount, state); one card."""
    return spark.createDataFrame([
        (i, 1, Decimal(str(amount)), 5, i % 2, None if after is None else START + timedelta(minutes=after), state, "Chip Transaction")
        for i, after, amount, state in rows
    ], SCHEMA).repartition(3)


def test_journeys_up_to_an_hour_over_midnight(spark):
    rows = [(1, 0, 5, "OH"), (2, 60, 5, "TX"), (3, 121, 5, "OH"), (4, 121, 5, None), (5, 121, 5, "ME"), (6, None, 5, "TX"), (7, 180, 5, "ME")]
    got = card_sequences.impossible_journeys(_clean(spark, rows)).orderBy("id").collect()
    assert [(r.id, r.merchant_state, r.previous_id, r.previous_state) for r in got] == [(2, "TX", 1, "OH"), (5, "ME", 3, "OH")]


def test_sessions_go_on_for_days(spark):
    rows = [(i, 60 * i, 2, "OH") for i in range(60)] + [(100, 59 * 60, -3, "OH"), (101, 60 * 60 + 1, 1, "OH"), (102, None, 1, "OH")]
    labels = spark.createDataFrame([(100, " Yes "), (100, "Yes"), (101, "No"), (None, "Yes")], "id long, Fraud_Status string")
    got = card_sequences.card_sessions(_clean(spark, rows), labels).orderBy("session_start").collect()
    assert [(r.transactions, r.merchants, int(r.total_amount), r.fraud_transactions) for r in got] == [(61, 2, 123, 1), (1, 1, 1, 0)]
    assert got[0].session_end - got[0].session_start == timedelta(hours=59)


def test_uses_are_arranged_by_day_once_for_sessions(spark, monkeypatch):
    plans = []

    def save(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, purpose)

    monkeypatch.setattr(card_sequences, "saved", save)
    labels = spark.createDataFrame([(1, "Yes")], "id long, Fraud_Status string")
    card_sequences.card_sessions(_clean(spark, [(1, 0, 5, "OH"), (2, 60, 5, "TX")]), labels)
    assert plans[0].count("Exchange hashpartitioning(card_id") == 1


@pytest.mark.parametrize("trials,found", [
    ([(1, 0, 10), (2, 1, 1)], (2, 11)),
    ([(1, 0, 10), (2, 1, 10.5), (3, 2, 1)], None),
    ([(1, 100 - 7 * 1440, 4), (2, 1, 1), (3, 1, -50)], (2, 5)),
    ([(1, 99 - 7 * 1440, 4), (2, 1, 1)], None),
    ([(1, 0, 10), (2, 1, 1), (3, 99, 99)], None),
])
def test_trial_payments_before_a_large_one(spark, trials, found):
    rows = [(i, at, amount, "OH") for i, at, amount in trials] + [(9, 100, 100, "OH"), (10, 101, 500, "OH")]
    got = card_sequences.card_testing_sequences(_clean(spark, rows)).collect()
    assert [(r.id, r.small_payments, int(r.small_amount)) for r in got] == ([(9, *found)] if found else [])
