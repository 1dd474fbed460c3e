"""How many different cards a merchant saw in any range of dates, from stored daily sketches.

Distinct counts of single days cannot be added up, as a card may return.
HyperLogLog sketches can be merged, so one small sketch per merchant and day
answers every period, however long, without reading transactions again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches of 2**14 registers are off by 0.8 % as a rule; few cards are counted exactly.
LOG_REGISTERS = 14


def daily_card_sketches(clean: DataFrame) -> DataFrame:
    """One sketch of the cards used per merchant and calendar day; undated rows are left out."""
    return clean.where(F.col("date").isNotNull()).groupBy("merchant_id", F.to_date("date").alias("day")).agg(
        F.hll_sketch_agg("card_id", LOG_REGISTERS).alias("cards")
    )


def distinct_cards(daily: DataFrame, periods: list[tuple[date, date]]) -> DataFrame:
    """Distinct cards per period and merchant, from the sketches of its days.

    Both dates of a period belong to it, and periods may overlap.  A merchant
    without a use in a period has no row for it.
    """
    asked = F.array(*(F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in sorted(set(periods))))
    within = F.filter(asked, lambda p: F.col("day").between(p["from_date"], p["to_date"]))
    return (
        daily.select("merchant_id", "cards", F.explode(within).alias("period"))
        .groupBy("period.from_date", "period.to_date", "merchant_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards"))
    )
