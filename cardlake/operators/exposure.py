"""Where card data may have been stolen.

A thief who copies cards at one merchant uses them elsewhere later.  Cards
that were used at the same merchant shortly before their first fraud point
at that merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import strip
from cardlake.operators.reports import FRAUD
from cardlake.sources.sinks import saved

# How long before a card's first fraud its use at a merchant counts as exposure.
EXPOSURE_DAYS = 30


def merchants_before_first_fraud(clean: DataFrame, labels: DataFrame, days: int = EXPOSURE_DAYS) -> DataFrame:
    """Per merchant: cards used there, and how many of them at most ``days`` before their first fraud.

    Undated transactions are left out.  A use at the instant of the first
    fraud does not count; one exactly ``days`` earlier does.  Every merchant is
    listed, the one with the most exposed cards first.

    The uses are written once and read by each step.  Only cards with a fraud
    take part in the join on the card; it is followed by a shuffle of its own,
    so that adaptive execution may split a card that holds many of the rows.
    """
    dated = clean.where(F.col("date").isNotNull()).select("id", "card_id", "merchant_id", "date")
    uses = saved(dated, "card-uses")
    frauds = labels.where(strip("Fraud_Status") == FRAUD).select("id")
    first = saved(
        uses.join(frauds, "id", "left_semi").groupBy("card_id").agg(F.min("date").alias("first_fraud")), "first-frauds"
    )
    cards = uses.select("merchant_id", "card_id").distinct().groupBy("merchant_id").agg(F.count("card_id").alias("cards"))
    shortly_before = (F.col("date") < F.col("first_fraud")) & (
        F.col("date") >= F.col("first_fraud") - F.make_dt_interval(days=F.lit(days))
    )
    exposed = (
        uses.join(first, "card_id").where(shortly_before).select("merchant_id", "card_id")
        .repartition("merchant_id", "card_id").distinct()
        .groupBy("merchant_id").agg(F.count("card_id").alias("exposed_cards"))
    )
    return (
        cards.join(exposed, "merchant_id", "left")
        .select("merchant_id", "cards", F.coalesce("exposed_cards", F.lit(0).cast("bigint")).alias("exposed_cards"))
        .withColumn("exposed_share", F.col("exposed_cards") / F.col("cards") * 100)
        .orderBy(F.col("exposed_cards").desc(), "merchant_id")
    )
