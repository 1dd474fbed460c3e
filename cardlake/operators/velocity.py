"""Card velocity: how busy a card was just before each transaction.

A burst of purchases on one card is a common sign of a stolen card.  For
every clean transaction this counts the same card's transactions, and sums
their absolute amounts, over the hour and the day up to it: the frames are
``[date - 1 hour, date]`` and ``[date - 1 day, date]``, the transaction
itself and others at the same instant included.  Undated transactions are
kept, with null figures.

A card can hold a large share of all rows, so the windows are not
partitioned by card alone.  They are partitioned by card and calendar day,
and each dated row is also copied, as context only, into the next day of its
card.  The longest frame is one day, so every row a frame needs is either
in the row's own day or the previous one.  Each task then holds at most
two days of one card, and no card's whole history lands in one task.
Undated rows need no frame and are spread over days that no dated row has.
The copies double the rows shuffled; the clean table itself is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Look-back frames: output column suffix and the SQL interval it spans.
# Both must stay within one day, the span of the context copies.
FRAMES = (("1h", "INTERVAL 1 HOUR"), ("24h", "INTERVAL 1 DAY"))

_DAY = "__day"
_COPY = "__copy"
# Undated rows of a card are spread over so many days, all before the first century.
UNDATED_DAYS = 1000


def _frame(agg: str, lookback: str) -> F.Column:
    return F.expr(
        f"{agg} OVER (PARTITION BY card_id, {_DAY} ORDER BY date "
        f"RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW)"
    )


def card_velocity(clean: DataFrame) -> DataFrame:
    """Every clean transaction with its card's counts and absolute amounts over the last hour and day."""
    keep = ["id", "mcc", "amount", "card_id", "date"]
    dated = F.col("date").isNotNull()
    spread = F.date_sub(F.lit("0001-01-01").cast("date"), F.pmod(F.xxhash64("id"), F.lit(UNDATED_DAYS)).cast("int") + 1)
    days = F.when(dated, F.array(F.to_date("date"), F.date_add(F.to_date("date"), 1))).otherwise(F.array(spread))
    figures = {}
    for suffix, lookback in FRAMES:
        figures[f"txn_count_{suffix}"] = F.when(dated, _frame("count(*)", lookback))
        figures[f"amount_{suffix}"] = F.when(dated, _frame("sum(abs(amount))", lookback))
    return (
        clean.select(*keep, F.posexplode(days).alias(_COPY, _DAY))
        .withColumns(figures)
        .where(F.col(_COPY) == 0)
        .drop(_COPY, _DAY)
    )
