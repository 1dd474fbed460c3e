"""What differs between two tables: between two runs of a job, or between past and recent transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved

COMPARED = ("id", "mcc", "amount", "date", "Category", "Business_Type", "Fraud_Status")
# Columns, besides the amount, whose values are compared by their shares.
SHARED_VALUES = ("hour", "use_chip", "Category", "Business_Type")


def differing_rows(before: DataFrame, after: DataFrame, columns: tuple[str, ...] = COMPARED) -> DataFrame:
    """Combinations of ``columns`` that the two tables hold in different numbers, with both numbers.

    Nulls equal nulls and texts compare exactly.  An altered row shows as its
    old form and its new one.  Both tables are counted in one aggregation, so
    copies of a row are added up before they move.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    numbers = ("copies_before", "copies_after")
    both = before.select(*columns, one.alias(numbers[0]), none.alias(numbers[1])).unionByName(
        after.select(*columns, none.alias(numbers[0]), one.alias(numbers[1]))
    )
    counted = both.groupBy(*columns).agg(*(F.sum(n).alias(n) for n in numbers))
    return counted.where("copies_before <> copies_after")


def _greatest_gap(amounts: DataFrame) -> DataFrame:
    """Row counts of both sides, and the greatest gap between their shares of amounts up to any value.

    ``amounts`` has one row per amount.  They are dealt into ranges, each of
    which is added up in order by itself and continues from the totals of the
    ranges before it.
    """
    dealt = saved(amounts.repartitionByRange("amount").withColumn("range", F.spark_partition_id()), "amount-ranges")
    sides = ("training", "recent")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("range").agg(*(F.sum(s).alias(s) for s in sides)).select(
        "range", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides),
        *(F.sum(s).over(Window.partitionBy()).alias(f"{s}_rows") for s in sides),
    )
    so_far = Window.partitionBy("range").orderBy("amount")
    up_to = dealt.select("range", *(F.sum(s).over(so_far).alias(s) for s in sides)).join(ranges, "range")

    def share(side: str) -> Column:
        return F.try_divide(F.col(side) + F.col(f"{side}_before"), F.col(f"{side}_rows"))

    return up_to.agg(
        *(F.coalesce(F.max(f"{s}_rows"), F.lit(0)).alias(f"{s}_rows") for s in sides),
        F.max(F.abs(share("training") - share("recent"))).alias("drift"),
    ).select(F.lit("amount").alias("column_name"), "*")


def input_drift(enriched: DataFrame, since: datetime) -> DataFrame:
    """Per column that the fraud model reads, how far rows from ``since`` on differ from earlier ones.

    0 means alike and 1 nothing in common; null if one side has no rows.  For
    the amount it is the greatest gap between the two shares of rows up to any
    amount, for other columns half the sum of all differences in share.
    Undated rows are left out.
    """
    recent = F.col("date") >= F.lit(since)
    counts = [F.count_if(~recent).alias("training"), F.count_if(recent).alias("recent")]
    dated = enriched.where(F.col("date").isNotNull()).withColumn("hour", F.hour("date").cast("string"))
    amounts = dated.groupBy("amount").agg(*counts)
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SHARED_VALUES)))
    per_value = saved(dated.select("date", values.alias("v")).groupBy("v.column_name", "v.value").agg(*counts), "value-counts")
    totals = per_value.groupBy("column_name").agg(F.sum("training").alias("training_rows"), F.sum("recent").alias("recent_rows"))
    gap = F.abs(F.try_divide("training", "training_rows") - F.try_divide("recent", "recent_rows"))
    shares = per_value.join(totals, "column_name").groupBy("column_name", "training_rows", "recent_rows").agg((F.sum(gap) / 2).alias("drift"))
    names = enriched.sparkSession.createDataFrame([(c,) for c in ("amount", *SHARED_VALUES)], "column_name string")
    found = names.join(_greatest_gap(amounts).unionByName(shares), "column_name", "left").fillna(0, ["training_rows", "recent_rows"])
    return found.withColumn("drift", F.round("drift", 9))
