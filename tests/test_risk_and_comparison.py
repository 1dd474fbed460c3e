"""Spreading risk, distinct cards of periods and table comparison against plain versions, on rows made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from cardlake.operators import comparison, distinct_cards, risk_spread


def _visits() -> list[tuple[int, int, int]]:
    """(id, card, merchant): a busy card, a chain of merchants, and a merchant and card linked to no other."""
    rng = random.Random(4)
    pairs = [(1, rng.randrange(12)) for _ in range(150)] + [(rng.randrange(2, 30), rng.randrange(12)) for _ in range(150)]
    pairs += [(100 + i, m) for i in range(4) for m in (11 + i, 12 + i)] + [(200, 50), (200, 51), (200, 51)]
    return [(i, card, merchant) for i, (card, merchant) in enumerate(pairs)]


def _exact(rows: list[tuple[int, int, int]], frauds: set[int]) -> dict[int, float]:
    cards, merchants = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    uses, fraud = np.zeros((len(cards), len(merchants))), np.zeros(len(cards))
    for i, card, merchant in rows:
        uses[cards.index(card), merchants.index(merchant)] += 1
        fraud[cards.index(card)] += i in frauds
    of_card, of_merchant = uses / uses.sum(1, keepdims=True), (uses / uses.sum(0)).T
    system = np.eye(len(merchants)) - 0.85 * of_merchant @ of_card
    return dict(zip(merchants, np.linalg.solve(system, of_merchant @ (0.15 * fraud / uses.sum(1)))))


@pytest.mark.parametrize("frauds", [{3, 4, 160}, {0}, set()])
def test_risk_equals_the_exact_solution(spark, frauds):
    rows = _visits()
    clean = spark.createDataFrame(rows, "id long, card_id long, merchant_id long").repartition(3)
    labels = spark.createDataFrame([(i, " Yes ") for i in frauds] * 2 + [(9, "yes"), (None, "Yes")], "id long, Fraud_Status string")
    got = risk_spread.merchant_risk_spread(clean, labels).collect()
    want = _exact(rows, frauds)
    assert [r.merchant_id for r in got] == [r.merchant_id for r in sorted(got, key=lambda r: (-r.risk, r.merchant_id))]
    assert {r.merchant_id: r.transactions for r in got} == Counter(r[2] for r in rows)
    assert sum(r.fraud_transactions for r in got) == len(frauds)
    assert sum(r.risk * r.transactions for r in got) == pytest.approx(len(frauds), rel=1e-3)
    assert all(r.risk == pytest.approx(want[r.merchant_id], rel=1e-3, abs=1e-12) for r in got)
    assert {r.risk for r in got if r.merchant_id >= 50} == {0.0}


def test_no_transactions_no_risk(spark):
    clean = spark.createDataFrame([], "id long, card_id long, merchant_id long")
    assert risk_spread.merchant_risk_spread(clean, spark.createDataFrame([], "id long, Fraud_Status string")).count() == 0


def test_distinct_cards_of_periods(spark):
    rng, start = random.Random(5), datetime(2023, 12, 1, 23, 59)
    rows = [(rng.choice((1, 1, 1, 2)), rng.randrange(6000), start + timedelta(days=rng.randrange(60))) for _ in range(20_000)]
    rows += [(3, 7, start), (3, 7, start + timedelta(days=1)), (3, 8, None), (4, 1, None)]
    periods = [(date(2023, 12, 1), date(2024, 1, 29)), (date(2023, 12, 2), date(2023, 12, 2)), (date(2025, 1, 1), date(2025, 2, 1))]
    daily = distinct_cards.daily_card_sketches(spark.createDataFrame(rows, "merchant_id long, card_id long, date timestamp_ntz").repartition(4))
    want = defaultdict(set)
    for merchant, card, at in rows:
        for first, last in periods:
            if at and first <= at.date() <= last:
                want[first, last, merchant].add(card)
    got = {(r.from_date, r.to_date, r.merchant_id): r.cards for r in distinct_cards.distinct_cards(daily, periods).collect()}
    assert got.keys() == want.keys() and len(got) == 6
    assert all(abs(n - len(want[k])) <= math.ceil(0.05 * len(want[k])) for k, n in got.items())
    assert got[periods[0][0], periods[0][1], 3] == 1


def test_differing_rows(spark):
    schema = "a long, b string, other int"
    before = spark.createDataFrame([(1, "x", 1), (1, "x", 2), (None, None, 1), (2, "y", 1), (3, "Z", 1)], schema)
    after = spark.createDataFrame([(1, "x", 3), (None, None, 2), (2, "y", 1), (3, "z", 1), (3, "z", 1)], schema)
    rows = lambda a, b: sorted(map(tuple, comparison.differing_rows(a, b, ("a", "b")).collect()))
    assert rows(before, after) == [(1, "x", 2, 1), (3, "Z", 1, 0), (3, "z", 0, 2)]
    assert rows(after, before) == [(a, b, n, m) for a, b, m, n in rows(before, after)]
    assert rows(before, before.repartition(3)) == []


def test_drift_without_rows_on_one_side(spark):
    schema = "date timestamp_ntz, amount decimal(24,6), use_chip string, Category string, Business_Type string"
    row = (datetime(2023, 5, 5), Decimal(5), "Chip", "A", None)
    for rows, count in (([row], 1), ([], 0)):
        got = comparison.input_drift(spark.createDataFrame(rows, schema), datetime(2024, 1, 1)).collect()
        assert len(got) == 5 and all((r.training_rows, r.recent_rows, r.drift) == (count, 0, None) for r in got)
