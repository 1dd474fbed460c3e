"""When fraud sets in: the days on which merchants change, and how long cards stay free of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.text import strip
from cardlake.operators.reports import FRAUD


def merchant_change_points(enriched: DataFrame) -> DataFrame:
    """Per merchant with fraud, the period in which frauds exceed its usual share the most.

    The excess of a period is its frauds minus its rows times the share of
    fraud over all days.  Of a running sum of daily excesses, the period ends
    where the sum lies highest above its lowest earlier point (CUSUM).  Sums
    are kept as whole numbers, multiplied by the merchant's rows.  Of equal
    periods the one that ends first counts, and of these the shortest.

    Rows are added up by merchant and day first, so a merchant is put in order
    as one row a day.
    """
    daily = enriched.where(F.col("date").isNotNull()).groupBy("merchant_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Fraud_Status") == FRAUD).alias("frauds")
    )
    merchant = Window.partitionBy("merchant_id")
    so_far = merchant.orderBy("day")
    summed = daily.withColumns({
        "all_rows": F.sum("rows").over(merchant), "all_frauds": F.sum("frauds").over(merchant),
        "rows_to": F.sum("rows").over(so_far), "frauds_to": F.sum("frauds").over(so_far),
    }).where("all_frauds > 0")
    exact = "decimal(38,0)"

    def height(frauds: str, rows: str) -> F.Column:
        return F.col(frauds).cast("decimal(19,0)") * F.col("all_rows") - F.col(rows).cast("decimal(19,0)") * F.col("all_frauds")

    before = summed.withColumns({"rows_before": F.col("rows_to") - F.col("rows"), "frauds_before": F.col("frauds_to") - F.col("frauds")})
    lowest = F.min(F.struct(
        height("frauds_before", "rows_before").cast(exact).alias("height"), (-F.unix_date("day")).alias("recent"), "day", "rows_before", "frauds_before",
    )).over(so_far)
    periods = before.withColumn("start", lowest).withColumn("excess", height("frauds_to", "rows_to").cast(exact) - F.col("start.height"))
    best = F.max(F.struct("excess", (-F.unix_date("day")).alias("early"), "day", "start", "rows_to", "frauds_to", "all_rows"))
    return (
        periods.groupBy("merchant_id").agg(best.alias("best"))
        .select(
            "merchant_id", F.col("best.start.day").alias("shift_date"), F.col("best.day").alias("peak_date"),
            (F.col("best.rows_to") - F.col("best.start.rows_before")).alias("transactions"),
            (F.col("best.frauds_to") - F.col("best.start.frauds_before")).alias("fraud_transactions"),
            (F.col("best.excess").cast("double") / F.col("best.all_rows")).alias("excess"),
        )
        .orderBy(F.col("excess").desc(), "merchant_id")
    )


def time_to_first_fraud(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of cards still free of fraud so many days after their first use (Kaplan-Meier).

    Cards without fraud are watched until their last use and leave the count
    of cards at risk afterwards.  Undated rows are left out.  One row for each
    number of days at which some card has its first fraud.
    """
    frauds = labels.where(strip("Fraud_Status") == FRAUD).select("id", F.lit(True).alias("fraud")).distinct()
    day = F.to_date("date")
    cards = (
        clean.where(F.col("date").isNotNull()).select("id", "card_id", "date").join(frauds, "id", "left")
        .groupBy("card_id").agg(F.min(day).alias("first"), F.max(day).alias("last"), F.min(F.when(F.col("fraud"), day)).alias("fraud"))
    )
    ends = cards.groupBy(F.date_diff(F.coalesce("fraud", "last"), F.col("first")).alias("days")).agg(
        F.count(F.lit(1)).alias("cards"), F.count("fraud").alias("first_frauds")
    )
    # From here on there is one row a day at most.
    later = Window.orderBy(F.col("days").desc())
    at_risk = ends.withColumn("cards_at_risk", F.sum("cards").over(later)).where("first_frauds > 0")
    free = F.product(1 - F.col("first_frauds") / F.col("cards_at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "cards_at_risk", "first_frauds", (100 * free).alias("free_share")).orderBy("days")
