"""Column expressions shared by the cleaning and reporting operators."""

from cardlake.functions.text import NULL_TOKENS, WHITESPACE, is_blank, null_tokens_to_null, strip
from cardlake.functions.parsing import (
    AMOUNT_TYPE,
    amount_from_text,
    payment_type,
    timestamp_from_iso,
    timestamp_from_pattern,
    whole_long_from_text,
)

__all__ = [
    "AMOUNT_TYPE",
    "NULL_TOKENS",
    "WHITESPACE",
    "amount_from_text",
    "is_blank",
    "null_tokens_to_null",
    "payment_type",
    "strip",
    "timestamp_from_iso",
    "timestamp_from_pattern",
    "whole_long_from_text",
]
