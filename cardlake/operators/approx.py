"""Approximate reports for very large tables.

Exact distinct counts and exact quantiles need every distinct value or
every value of a group in one place.  These variants use fixed-size
sketches merged across tasks instead: HyperLogLog++ for distinct counts
and Greenwald-Khanna summaries for quantiles, so memory per group stays
constant however large the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parsing import AMOUNT_TYPE
from cardlake.operators.reports import FRAUD, LEGITIMATE, UNKNOWN

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_business_type_counts(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct business types overall and per standard status, from sketches."""
    bt = F.col("Business_Type")
    status = F.col("Fraud_Status")

    def distinct(c):
        return F.approx_count_distinct(c, rsd)

    return enriched.agg(
        distinct(bt).alias("business_types"),
        distinct(F.when(status == FRAUD, bt)).alias("fraudulent_business_types"),
        distinct(F.when(status == LEGITIMATE, bt)).alias("legitimate_business_types"),
        distinct(F.when(status == UNKNOWN, bt)).alias("unknown_business_types"),
    )


def approx_median_amount_by_date(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median signed amount per calendar date (undated rows left out)."""
    return (
        enriched.where(F.col("date").isNotNull())
        .groupBy(F.to_date("date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.percentile_approx("amount", 0.5, accuracy).cast(AMOUNT_TYPE).alias("median_amount"),
        )
        .orderBy("date")
    )


def approx_amount_percentiles_by_business_type(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of absolute amount per business type."""
    q = F.percentile_approx(F.abs(F.col("amount")), [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.groupBy("Business_Type")
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("q"))
        .select(
            "Business_Type",
            "transactions",
            *[F.col("q")[i].cast(AMOUNT_TYPE).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        )
        .orderBy("Business_Type")
    )
