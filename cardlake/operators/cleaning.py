"""Cleaning the raw transaction feed.

The chain, in order: drop records carrying an error message, parse the
amount, coerce the id and merchant code to exact integers, drop records
missing any of the three, drop zero amounts, parse the timestamp and keep
one record per (id, mcc, amount).  The error filter runs before
deduplication, so a later copy that failed can never displace a good one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from cardlake.functions.parsing import (
    amount_from_text,
    payment_type,
    timestamp_from_iso,
    timestamp_from_pattern,
    whole_long_from_text,
)
from cardlake.functions.text import is_blank

# A transaction is identified by these three columns after cleaning.
DEDUP_KEY = ("id", "mcc", "amount")

# Whole records that one task puts in order within its memory, about 60 MB of them.
RECORDS_PER_TASK = 300_000


def _replace(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace column ``name`` in place, keeping the column order."""
    return df.select(*[value.alias(name) if c == name else F.col(f"`{c}`") for c in df.columns])


def drop_errored(df: DataFrame, col: str = "errors") -> DataFrame:
    """Keep records whose error text is null or only white space."""
    return df.where(is_blank(col))


def parse_amount(df: DataFrame, col: str = "amount") -> DataFrame:
    """Parse the dollar amount text into a signed decimal (null when unreadable)."""
    return _replace(df, col, amount_from_text(col))


def coerce_keys(df: DataFrame, cols: tuple[str, ...] = ("id", "mcc")) -> DataFrame:
    """Turn key text into exact 64-bit integers; junk and fractions become null."""
    for c in cols:
        df = _replace(df, c, whole_long_from_text(c))
    return df


def drop_incomplete(df: DataFrame, cols: tuple[str, ...] = DEDUP_KEY) -> DataFrame:
    """Drop records with a null in any of ``cols``; the date is not required."""
    return df.dropna(subset=list(cols))


def drop_zero_amount(df: DataFrame, col: str = "amount") -> DataFrame:
    """Keep non-null, non-zero amounts; negative amounts (debits) stay."""
    return df.where(F.col(col) != 0)


def parse_date(df: DataFrame, col: str = "date", pattern: str | None = None) -> DataFrame:
    """Parse the transaction time into a timestamp without zone.

    Without ``pattern`` ISO text is accepted (see ``timestamp_from_iso``);
    with one, the text must match that datetime pattern.  Unreadable text
    gives null and the record stays.
    """
    value = timestamp_from_iso(col) if pattern is None else timestamp_from_pattern(col, pattern)
    return _replace(df, col, value)


def _orderable(df: DataFrame, names: list[str]) -> list[str]:
    unorderable = (MapType, ArrayType, StructType, BinaryType)
    types = {f.name: f.dataType for f in df.schema.fields}
    return [n for n in names if not isinstance(types[n], unorderable)]


def latest_first(df: DataFrame, keys: tuple[str, ...] = DEDUP_KEY, order: str = "date",
                 undated_wins: bool = True) -> list[Column]:
    """Sort order that puts the record to keep first within a key group.

    The latest ``order`` value wins; with ``undated_wins`` a null date beats
    every date, otherwise a null date loses to any date.  Remaining
    columns break ties so the survivor does not depend on partitioning.
    """
    first = F.col(order).desc_nulls_first() if undated_wins else F.col(order).desc_nulls_last()
    rest = _orderable(df, [c for c in df.columns if c not in keys and c != order])
    return [first] + [F.col(f"`{c}`").asc_nulls_first() for c in rest]


def keep_latest(df: DataFrame, keys: tuple[str, ...] = DEDUP_KEY, order: str = "date",
                undated_wins: bool = True) -> DataFrame:
    """Keep one whole record per key group, the latest by ``order``.

    Null keys group together.  Planned as a ranking window filtered to rank
    one, which Spark turns into a per-partition group limit before the
    shuffle and a final one after it: each map task forwards at most one
    record per key, so a key repeated a billion times still moves only one
    record per map task.
    """
    rank = "__keep_latest_rank"
    w = Window.partitionBy(*keys).orderBy(*latest_first(df, keys, order, undated_wins))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def tasks_to_sort(records: DataFrame) -> int:
    """Number of tasks to deal ``records`` to before they are put in order.

    Records take several times more memory than their shuffled, compressed
    form, by whose size Spark would join partitions.  Tasks would then spill.
    """
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // RECORDS_PER_TASK))


def typed_candidates(loaded: DataFrame, pattern: str | None = None) -> DataFrame:
    """Records that pass every filter of the cleaning chain, typed, not yet deduplicated."""
    return (
        loaded.transform(drop_errored)
        .transform(parse_amount)
        .transform(coerce_keys)
        .transform(drop_incomplete)
        .transform(drop_zero_amount)
        .transform(lambda d: parse_date(d, pattern=pattern))
    )


def clean_transactions(loaded: DataFrame, pattern: str | None = None, undated_wins: bool = True) -> DataFrame:
    """The whole cleaning chain: one typed record per (id, mcc, amount)."""
    return keep_latest(typed_candidates(loaded, pattern), undated_wins=undated_wins)


def clean_by_id(loaded: DataFrame, pattern: str | None = None, undated_wins: bool = True) -> DataFrame:
    """The rows of ``clean_transactions``, with all rows of an id in one partition and in order.

    For jobs that go on to join by id: whole records are moved and sorted once,
    for deduplication and join together.  In exchange, repeated copies are
    only dropped after they have moved.
    """
    dealt = typed_candidates(loaded, pattern).repartition(tasks_to_sort(loaded), "id")
    return keep_latest(dealt, undated_wins=undated_wins)


def latest_dates(candidates: DataFrame, keys: tuple[str, ...] = DEDUP_KEY, order: str = "date") -> DataFrame:
    """One row per key group with the date of the record ``keep_latest`` keeps.

    The same rows as ``keep_latest(candidates).select(*keys, order)``.  Every
    copy in a group shares the key, and the kept copy's date is null when
    any copy is undated, else the latest.  It is planned as a hash
    aggregation, combined before the shuffle, over the key and date columns
    alone.  Consumers that read no other clean column skip scanning the
    rest of the record and sorting whole records for the tie-break.
    """
    dated, copies = F.count(order), F.count(F.lit(1))
    return candidates.groupBy(*keys).agg(F.when(dated == copies, F.max(order)).alias(order))


def clean_key_dates(loaded: DataFrame, pattern: str | None = None) -> DataFrame:
    """The clean table's ``id``, ``mcc``, ``amount`` and ``date`` columns only (see ``latest_dates``)."""
    return latest_dates(typed_candidates(loaded, pattern))


def classify_payment(df: DataFrame, col: str = "amount") -> DataFrame:
    """Add ``payment_type``: ``Debit`` for negative amounts, else ``Credit``."""
    return df.withColumn("payment_type", payment_type(col))
