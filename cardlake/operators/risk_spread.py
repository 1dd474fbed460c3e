"""Fraud risk that spreads between merchants and the cards used there.

A merchant is as risky as the cards it sees, and a card as risky as its own
frauds and the merchants it visits.  The risks that fit both rules are a sum
of ever smaller steps: frauds count at the merchants of their cards first,
then at merchants that share cards with these, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import strip
from cardlake.operators.reports import FRAUD
from cardlake.sources.sinks import new_work_folder, saved, temporary_tables

# Share of a card's risk that comes from the merchants it visits.
SPREAD = 0.85
# Greatest relative error of a risk.
TOLERANCE = 0.0005


def _mean(visits: DataFrame, values: DataFrame, of: str, by: str) -> DataFrame:
    """Mean ``value`` of the ``of`` side for each ``by``, every transaction counting once."""
    return visits.join(values, of).groupBy(by).agg((F.sum(F.col("rows") * F.col("value")) / F.sum("rows")).alias("value"))


def merchant_risk_spread(clean: DataFrame, labels: DataFrame, spread: float = SPREAD, tolerance: float = TOLERANCE) -> DataFrame:
    """Per merchant its transactions, frauds and risk, riskiest first.

    A transaction that any label row calls fraudulent is one fraud.  Risks
    times transactions add up to all frauds.  Merchants that no chain of cards
    links to a fraud have risk 0.

    Transactions are added up by card and merchant first.  If no merchant's
    step is more than q times the one before, the same holds for all later
    steps, so what is still to come is at most q / (1 - q) times the last
    step; the smallest ratio bounds it from below.  Steps are added until both
    bounds agree within ``tolerance`` for every merchant.
    """
    spark = clean.sparkSession
    folder = new_work_folder(spark, "merchant-risk")
    with temporary_tables(spark):
        frauds = labels.where(strip("Fraud_Status") == FRAUD).select("id", F.lit(1).alias("fraud")).distinct()
        visits = saved(
            clean.select("id", "card_id", "merchant_id").join(frauds, "id", "left").groupBy("card_id", "merchant_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("fraud").alias("frauds")), "card-visits",
        )
        own = visits.groupBy("card_id").agg(((1 - spread) * F.sum("frauds") / F.sum("rows")).alias("value"))
        risks = saved(_mean(visits, own, "card_id", "merchant_id").withColumn("risk", F.col("value")), "risk-step")
        while True:
            cards = _mean(visits, risks.select("merchant_id", "value"), "merchant_id", "card_id")
            step = _mean(visits, cards, "card_id", "merchant_id").select("merchant_id", (spread * F.col("value")).alias("next"))
            risks = saved(risks.join(step, "merchant_id").select(
                "merchant_id", F.col("next").alias("value"), (F.col("risk") + F.col("next")).alias("risk"), F.col("value").alias("before")
            ), "risk-step")
            ratio = F.try_divide("value", "before")
            least, most, share, reached = risks.where("value > 0").agg(
                F.min(ratio), F.max(ratio), F.max(F.col("value") / F.col("risk")), F.count_if(F.col("before") == 0)
            ).first()
            if share is None:  # no fraud at all
                to_come = 0.0
                break
            if not reached and most < 1:
                low, high = least / (1 - least), most / (1 - most)
                if (high - low) / 2 * share <= tolerance:
                    to_come = (low + high) / 2
                    break
        totals = visits.groupBy("merchant_id").agg(F.sum("rows").alias("transactions"), F.sum("frauds").alias("fraud_transactions"))
        found = totals.join(risks, "merchant_id").select(*totals.columns, (F.col("risk") + to_come * F.col("value")).alias("risk"))
        found.write.parquet(folder)
    return spark.read.schema(found.schema).parquet(folder).orderBy(F.col("risk").desc(), "merchant_id")
