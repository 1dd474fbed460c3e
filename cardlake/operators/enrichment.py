"""Attaching merchant attributes and fraud labels to clean transactions.

Both lookups are left joins that keep every transaction.  Neither lookup
is deduplicated: a key listed twice repeats the transaction, and a
lookup row with a null key matches nothing.  Spark chooses each join by the
lookup's size in bytes: it broadcasts the short merchant code list and
shuffles the label list on ``id``, where adaptive execution splits skewed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import strip

ATTRIBUTES = ("Category", "Business_Type", "Fraud_Status")


def _left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left equi-join on ``key`` keeping the left column order, then the right's columns."""
    other = f"__lookup_{key}"
    right = right.withColumnRenamed(key, other)
    joined = left.join(right, left[key] == right[other], "left")
    return joined.select(*[left[f"`{c}`"] for c in left.columns], *[right[f"`{c}`"] for c in right.columns if c != other])


def join_merchants(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """Attach raw ``Category``, ``Business_Type`` and any further merchant columns by merchant code."""
    return _left_join(clean, merchants, "mcc")


def join_fraud_labels(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the raw ``Fraud_Status`` and any further label columns by transaction id."""
    return _left_join(transactions, labels, "id")


def fill_unknown(df: DataFrame, cols: tuple[str, ...] = ATTRIBUTES, default: str = "Unknown") -> DataFrame:
    """Strip the attributes; null or empty becomes ``default``.  Case is kept."""
    fixed = {c: F.coalesce(F.nullif(strip(c), F.lit("")), F.lit(default)) for c in cols}
    return df.select(*[fixed[c].alias(c) if c in fixed else F.col(f"`{c}`") for c in df.columns])


def with_merchants(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """The merchant half of enrichment alone, for jobs that must not see fraud labels."""
    return fill_unknown(join_merchants(clean, merchants), ("Category", "Business_Type"))


def enrich_transactions(clean: DataFrame, merchants: DataFrame, labels: DataFrame) -> DataFrame:
    """Both joins, then ``Unknown`` for missing attributes.  Further lookup columns come last."""
    joined = clean.transform(lambda d: join_merchants(d, merchants)).transform(
        lambda d: join_fraud_labels(d, labels)
    ).transform(fill_unknown)
    own = [*clean.columns, *ATTRIBUTES]
    return joined.select(*[f"`{c}`" for c in own], *[f"`{c}`" for c in joined.columns if c not in own])
