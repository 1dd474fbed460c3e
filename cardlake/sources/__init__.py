"""Reading, validating and writing the job's tables."""

from cardlake.sources.tables import (
    LABEL_COLUMNS,
    MERCHANT_COLUMNS,
    TABLE_NAMES,
    TRANSACTION_COLUMNS,
    Inputs,
    check_no_clashes,
    load_fraud_labels,
    load_merchant_codes,
    load_transactions,
    read_inputs,
    read_table,
    require_columns,
)
from cardlake.sources.sinks import replace_table, write_tables

__all__ = [
    "LABEL_COLUMNS",
    "MERCHANT_COLUMNS",
    "TABLE_NAMES",
    "TRANSACTION_COLUMNS",
    "Inputs",
    "check_no_clashes",
    "load_fraud_labels",
    "load_merchant_codes",
    "load_transactions",
    "read_inputs",
    "read_table",
    "replace_table",
    "require_columns",
    "write_tables",
]
