"""Approximate reports within their stated error; the fraud model's hold-out check."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardlake.operators import approx, reports
from cardlake.plans import batch_job
from cardlake.plans import queries as q


@pytest.fixture(scope="module")
def enriched(spark, data_dir):
    return batch_job.stages_from(spark, f"{data_dir}/sf0.01").enriched.checkpoint()


def test_distinct_counts_within_five_percent(enriched):
    exact = reports.business_type_counts(enriched).first().asDict()
    estimate = approx.approx_business_type_counts(enriched).first().asDict()
    for name, value in exact.items():
        assert abs(estimate[name] - value) <= math.ceil(0.05 * value), name


def _rank_ok(values, got, q):
    """``got`` occurs among ``values`` at an ascending rank within q*n +/- 0.01*n, rounded outward."""
    values = sorted(values)
    n = len(values)
    lo = max(1, math.floor(q * n - 0.01 * n))
    hi = math.ceil(q * n + 0.01 * n)
    return any(lo <= i + 1 <= hi for i, v in enumerate(values) if v == got)


def test_median_by_date_within_rank_error(enriched):
    medians = {r.date: r for r in approx.approx_median_amount_by_date(enriched).collect()}
    rows = enriched.where(F.col("date").isNotNull()).select(F.to_date("date").alias("d"), "amount").collect()
    by_date = {}
    for r in rows:
        by_date.setdefault(r.d, []).append(r.amount)
    assert set(medians) == set(by_date)
    for d, values in by_date.items():
        assert medians[d].transactions == len(values)
        assert _rank_ok(values, medians[d].median_amount, 0.5), d


def test_percentiles_by_business_type(enriched):
    out = approx.approx_amount_percentiles_by_business_type(enriched).collect()
    rows = enriched.select("Business_Type", F.abs("amount").alias("a")).collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r.Business_Type, []).append(r.a)
    assert {r.Business_Type for r in out} == set(by_type)
    for r in out:
        assert r.p50 <= r.p90 <= r.p99
        for share, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_type[r.Business_Type], v, share), (r.Business_Type, share)
