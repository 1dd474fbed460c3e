"""Lenient parsing of amounts, integer keys and timestamps.

Every parser returns null for text it cannot read; none of them raises, so
one bad record never fails a job, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.text import _col, strip

# Amounts are exact decimals: sums do not depend on partitioning and
# sub-cent values such as 0.004 survive.  Six places, rounded half up.
AMOUNT_TYPE = "decimal(24,6)"

# Wide enough for every 64-bit integer with a fractional part to test.
_KEY_DECIMAL = "decimal(38,18)"


# Control characters below U+0021 that are not white space.  Spark's casts
# trim every character up to U+0020 from both ends; mapping these to '#'
# first makes such text fail to parse, as it must, while the white space
# the casts trim is exactly the ASCII part of ``WHITESPACE``.
_NON_SPACE_CONTROLS = "".join(chr(i) for i in range(0x00, 0x09)) + "".join(chr(i) for i in range(0x0E, 0x1C))


def _guard(c: Column) -> Column:
    """``c`` with those characters mapped; text that has nothing to trim at its ends fails to parse by itself."""
    nothing_to_trim = (F.substring(c, 1, 1) > " ") & (F.substring(c, -1, 1) > " ")
    return F.when(nothing_to_trim, c).otherwise(F.translate(c, _NON_SPACE_CONTROLS, "#" * len(_NON_SPACE_CONTROLS)))


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once.

    Parsing fallbacks refer to their intermediate value several times;
    binding it through a one-element array keeps each row's work to one
    evaluation and keeps the generated code of the calling stage small.
    """
    return F.transform(F.array(value), body)[0]


def amount_from_text(c: Column | str) -> Column:
    """Dollar text to a signed decimal.

    Every ``$`` and ``,`` is deleted, the rest is stripped and read as a
    decimal number with optional sign, point and exponent.  ``$-5`` and
    ``-$5`` both give -5; ``(5.00)``, ``NaN``, ``inf`` and ``12d`` give null.
    Text padded only with ASCII white space parses without a regular
    expression; the Unicode strip runs only for text that fails that.
    """
    bare = F.replace(F.replace(_col(c), F.lit("$"), F.lit("")), F.lit(","), F.lit(""))
    return F.coalesce(
        _guard(bare).try_cast(AMOUNT_TYPE),
        _let(bare, lambda b: _guard(strip(b)).try_cast(AMOUNT_TYPE)),
    )


def whole_long_from_text(c: Column | str) -> Column:
    """Text holding a whole number within 64-bit range to that exact integer.

    ``5411``, `` 5411 `` and ``5411.0`` give 5411; ids above 2^53 stay exact
    because the value never passes through floating point.  Fractions,
    junk and out-of-range values give null.  Plain integers take a direct
    cast; only other text is stripped and read as a decimal.
    """
    raw = _col(c)
    whole = _let(
        _guard(strip(raw)).try_cast(_KEY_DECIMAL),
        lambda d: F.when(d == F.floor(d), d.try_cast("bigint")),
    )
    return F.coalesce(_guard(raw).try_cast("bigint"), whole)


ISO_TIME = r"^\s*\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\s*(Z|[+-]\d\d:?\d\d)?\s*$"


def timestamp_from_iso(c: Column | str) -> Column:
    """ISO date-time text to a timestamp without time zone.

    Date and time to the second must both be there, with a space or ``T``
    between them.  Fractions are accepted; a trailing offset or ``Z`` is
    dropped, keeping the wall-clock time.  Anything else is null.
    """
    return F.when(_col(c).rlike(ISO_TIME), _col(c).try_cast("timestamp_ntz"))


def timestamp_from_pattern(c: Column | str, pattern: str) -> Column:
    """Text written in a datetime ``pattern`` (e.g. ``MM/dd/yyyy HH:mm``).

    The stripped text must match the whole pattern, else null.  It is read as
    a time in UTC and counted from the epoch, so the wall-clock time is kept
    in every session time zone.
    """
    utc = F.try_to_timestamp(F.concat(strip(c), F.lit(" +00:00")), F.lit(f"{pattern} xxx"))
    since = F.make_dt_interval(secs=(F.unix_micros(utc).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def start_of_hour(time: Column | str) -> Column:
    """The full hour of a timestamp without time zone."""
    return F.to_date(_col(time)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_col(time)))


def month_of(time: Column | str) -> Column:
    """Month of a timestamp without time zone as ``YYYY-MM``."""
    return F.substring(_col(time).cast("string"), 1, 7)


def payment_type(amount: Column | str = "amount") -> Column:
    """``Debit`` for a negative amount, otherwise ``Credit``."""
    return F.when(_col(amount) < 0, F.lit("Debit")).otherwise(F.lit("Credit"))
