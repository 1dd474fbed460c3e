"""Text handling: null tokens and Unicode-aware stripping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Texts that CSV exports use for a missing value.  A field equal to one of
# them, exactly (case and surrounding spaces count), is read as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters treated as white space when stripping text: tab, line feed,
# vertical tab, form feed, carriage return, the file/group/record/unit
# separators U+001C to U+001F, space, next line U+0085, no-break space
# U+00A0, Ogham space mark U+1680, the spaces U+2000 to U+200A, line and
# paragraph separators U+2028 and U+2029, narrow no-break space U+202F,
# medium mathematical space U+205F and ideographic space U+3000.  Written
# as a regular-expression character class that both Java and RE2 accept.
WHITESPACE = (
    "\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)

STRIP_PATTERN = f"^[{WHITESPACE}]+|[{WHITESPACE}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``)."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(strip(c), F.lit("")) == F.lit("")


def null_tokens_to_null(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Replace every value equal to a null token by null, in every text column.

    Other columns pass through untouched and the column order is kept.
    """
    token_list = [F.lit(t) for t in tokens]
    longest = max(len(t.encode("utf-8")) for t in tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            # The byte-length test is cheaper than the set lookup and rules
            # out most values (ids, timestamps, names) before it.
            is_token = (F.octet_length(c) <= longest) & c.isin(*token_list)
            c = F.when(is_token, F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)
