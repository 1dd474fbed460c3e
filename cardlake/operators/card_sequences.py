"""Patterns in the order of a card's uses: journeys, sessions and trial payments.

A card can hold a large share of all rows, so no card's history is ever put
in order by one task.  Rows are ordered within a card and calendar day.  What
a day needs from earlier ones is handed over in two ways: the last uses
before midnight are copied into the next day as context, and running counts
are continued by adding up the totals of the days before, a few hundred rows
a card at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.text import strip
from cardlake.operators.reports import FRAUD
from cardlake.sources.sinks import saved

IN_ORDER = ("date", "id", "mcc", "amount")
ONLINE = "Online Transaction"
# Longest pause, in minutes, between two uses of one session, and between two uses of an impossible journey.
SESSION_GAP = JOURNEY_TIME = 60
# Payments of up to the first amount try a card out; one of the second or more exploits it.
TINY_AMOUNT, LARGE_AMOUNT = 10, 100
FEWEST_TRIALS, TRIAL_DAYS = 2, 7

_DAY, _COPY, _BEFORE = "__day", "__copy", "__before"


def _in_day() -> Window:
    return Window.partitionBy("card_id", _DAY).orderBy(*IN_ORDER)


def _with_previous(uses: DataFrame, minutes: int, *columns: str) -> DataFrame:
    """``uses`` with ``columns`` of the card's use directly before each as a struct; null if it was over ``minutes`` earlier.

    The rows stay arranged by card and day, and carry the day.
    """
    gap = F.make_dt_interval(mins=F.lit(minutes))
    days = F.sequence(F.to_date("date"), F.to_date(F.col("date") + gap))
    previous = F.lag(F.struct(*columns)).over(_in_day())
    copied = uses.select("*", F.posexplode(days).alias(_COPY, _DAY)).withColumn(_BEFORE, previous).where(F.col(_COPY) == 0)
    return copied.withColumn(_BEFORE, F.when(F.col(f"{_BEFORE}.date") >= F.col("date") - gap, F.col(_BEFORE))).drop(_COPY)


def _numbered(uses: DataFrame, counts: Column, name: str) -> DataFrame:
    """``uses`` with the number of the card's rows up to each one, itself included, for which ``counts`` holds."""
    running = F.sum(counts.cast("long")).over(_in_day().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dealt = uses if _DAY in uses.columns else uses.withColumn(_DAY, F.to_date("date"))
    rows = saved(dealt.withColumn(name, running), "numbered-uses")
    days = Window.partitionBy("card_id").orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("card_id", _DAY).agg(F.max(name).alias("n")).select(
        "card_id", _DAY, F.coalesce(F.sum("n").over(days), F.lit(0)).alias(_BEFORE)
    )
    return rows.join(earlier, ["card_id", _DAY]).withColumn(name, F.col(name) + F.col(_BEFORE)).drop(_DAY, _BEFORE)


def impossible_journeys(clean: DataFrame, minutes: int = JOURNEY_TIME) -> DataFrame:
    """In-person uses of a card in another state than its use directly before, at most ``minutes`` earlier.

    Undated and online uses are passed over, and so are those without a state.
    """
    in_person = clean.where(
        F.col("date").isNotNull() & F.col("merchant_state").isNotNull() & (F.col("use_chip") != ONLINE)
    ).select("id", "mcc", "amount", "card_id", "date", "merchant_state")
    return _with_previous(in_person, minutes, "id", "date", "merchant_state").where(
        F.col("merchant_state") != F.col(f"{_BEFORE}.merchant_state")
    ).select(
        *in_person.columns, F.col(f"{_BEFORE}.id").alias("previous_id"), F.col(f"{_BEFORE}.date").alias("previous_date"),
        F.col(f"{_BEFORE}.merchant_state").alias("previous_state"),
    )


def card_sessions(clean: DataFrame, labels: DataFrame, minutes: int = SESSION_GAP) -> DataFrame:
    """A card's dated uses in sessions, which end where no other use follows within ``minutes``.

    A session has no greatest length.  A transaction that any label row calls
    fraudulent counts as one fraud, however often it is listed.
    """
    frauds = labels.where(strip("Fraud_Status") == FRAUD).select("id", F.lit(1).alias("fraud")).distinct()
    uses = clean.where(F.col("date").isNotNull()).select(*IN_ORDER, "card_id", "merchant_id").join(frauds, "id", "left")
    linked = _with_previous(uses, minutes, "date")
    session = _numbered(linked.withColumn("starts", F.col(_BEFORE).isNull()).drop(_BEFORE), F.col("starts"), "session")
    return session.groupBy("card_id", "session").agg(
        F.min("date").alias("session_start"), F.max("date").alias("session_end"), F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("merchant_id").alias("merchants"), F.sum(F.abs("amount")).cast("decimal(38,6)").alias("total_amount"),
        F.count("fraud").alias("fraud_transactions"),
    ).drop("session")


def card_testing_sequences(clean: DataFrame, tiny: float = TINY_AMOUNT, large: float = LARGE_AMOUNT,
                           fewest: int = FEWEST_TRIALS, days: int = TRIAL_DAYS) -> DataFrame:
    """Payments of ``large`` or more that directly follow at least ``fewest`` payments of up to ``tiny`` each.

    Only payments at most ``days`` before the large one count; refunds and
    undated rows are passed over.  Every payment above ``tiny`` ends a run of
    tiny ones, so a run and the payment that ends it share a number.
    """
    payments = clean.where(F.col("date").isNotNull() & (F.col("amount") > 0)).select(*IN_ORDER, "card_id")
    runs = saved(_numbered(payments, F.col("amount") > tiny, "run"), "payment-runs")
    ends = runs.where((F.col("amount") > tiny) & (F.col("amount") >= large)).withColumn("run", F.col("run") - 1)
    trials = runs.where(F.col("amount") <= tiny).select("card_id", "run", F.col("date").alias("small_date"), F.col("amount").alias("small"))
    recent = F.col("small_date") >= F.col("date") - F.make_dt_interval(days=F.lit(days))
    return (
        ends.join(trials, ["card_id", "run"]).where(recent)
        .groupBy("id", "mcc", "amount", "card_id", "date")
        .agg(F.count(F.lit(1)).alias("small_payments"), F.sum("small").cast("decimal(38,6)").alias("small_amount"),
             F.min("small_date").alias("first_small_date"))
        .where(F.col("small_payments") >= fewest)
    )
