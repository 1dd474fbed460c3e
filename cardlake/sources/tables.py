"""The three inputs: transaction feed, merchant codes and fraud labels.

Inputs are read by column name.  Text columns stay text until the cleaning
operators parse them, so nothing is lost to schema inference, and a value
equal to one of the null tokens becomes null in every text column.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.parsing import whole_long_from_text
from cardlake.functions.text import null_tokens_to_null

# Columns each input must carry; any other transaction column passes through.
TRANSACTION_COLUMNS = ("id", "date", "amount", "mcc", "errors")
MERCHANT_COLUMNS = ("mcc", "Category", "Business_Type")
LABEL_COLUMNS = ("id", "Fraud_Status")

# Numbers of holders, cards and merchants; files that keep only text hold them as digits.
NUMBER_COLUMNS = ("client_id", "card_id", "merchant_id")

# File stem of each input inside an input folder.
TABLE_NAMES = {
    "transactions": "card_transactions",
    "merchant_codes": "merchant_codes",
    "fraud_labels": "fraud_labels",
}


class InputPaths(NamedTuple):
    """Where each input is stored."""

    transactions: str
    merchant_codes: str
    fraud_labels: str


class Inputs(NamedTuple):
    """The three loaded inputs."""

    transactions: DataFrame
    merchant_codes: DataFrame
    fraud_labels: DataFrame


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read one table.

    CSV files bind columns by header name, keep every field as text and
    treat a doubled quote inside a quoted field as a literal quote.
    ``multiLine`` stays off unless asked for, so large files still split.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("inferSchema", "false")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    """Raise ``ValueError`` naming the first required column that is missing."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise ValueError(f"{what} is missing required column '{name}'")


def check_no_clashes(transactions: DataFrame, merchants: DataFrame, labels: DataFrame) -> None:
    """Refuse inputs whose non-key columns share a name.

    The joins key on ``mcc`` (merchant codes) and ``id`` (labels); any
    other name present in two inputs would be ambiguous after the joins.
    """
    sides = {
        "transactions": set(transactions.columns),
        "merchant_codes": set(merchants.columns) - {"mcc"},
        "fraud_labels": set(labels.columns) - {"id"},
    }
    names = list(sides)
    for i, left in enumerate(names):
        for right in names[i + 1:]:
            shared = sides[left] & sides[right]
            if left == "transactions" and right == "merchant_codes":
                shared -= {"mcc"}
            if left == "transactions" and right == "fraud_labels":
                shared -= {"id"}
            if shared:
                name = sorted(shared)[0]
                raise ValueError(f"column '{name}' occurs in both {left} and {right}")


def load_transactions(raw: DataFrame) -> DataFrame:
    """Validate the transaction feed and turn null tokens into nulls.

    Holder, card and merchant numbers that arrive as text become integers.
    """
    require_columns(raw, TRANSACTION_COLUMNS, "transactions")
    as_text = [name for name, kind in raw.dtypes if name in NUMBER_COLUMNS and kind == "string"]
    return null_tokens_to_null(raw).withColumns({c: whole_long_from_text(c) for c in as_text})


def _keyed(raw: DataFrame, known: tuple[str, ...]) -> DataFrame:
    """A lookup with its first ``known`` column as an exact integer, then the other known and all further ones."""
    key, *others = known
    further = [f"`{c}`" for c in raw.columns if c not in known]
    return null_tokens_to_null(raw).select(whole_long_from_text(key).alias(key), *others, *further)


def load_merchant_codes(raw: DataFrame) -> DataFrame:
    """Validate the merchant code list and coerce ``mcc`` to an exact integer.  Further columns stay."""
    require_columns(raw, MERCHANT_COLUMNS, "merchant_codes")
    return _keyed(raw, MERCHANT_COLUMNS)


def load_fraud_labels(raw: DataFrame) -> DataFrame:
    """Validate the fraud label list and coerce ``id`` to an exact integer.  Further columns stay."""
    require_columns(raw, LABEL_COLUMNS, "fraud_labels")
    return _keyed(raw, LABEL_COLUMNS)


def input_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Path of one input table inside ``folder``."""
    return f"{folder.rstrip('/')}/{TABLE_NAMES[table]}.{fmt}"


def paths_in(folder: str, fmt: str = "parquet") -> InputPaths:
    """Paths of the three inputs stored side by side in ``folder``."""
    return InputPaths(*(input_path(folder, table, fmt) for table in InputPaths._fields))


def read_raw(spark: SparkSession, paths: InputPaths, fmt: str = "parquet", **options: str) -> dict[str, DataFrame]:
    """The three inputs as they are stored, by name."""
    return {name: read_table(spark, path, fmt, **options) for name, path in paths._asdict().items()}


def read_inputs(spark: SparkSession, folder: str, fmt: str = "parquet", **options: str) -> Inputs:
    """Read and load the three inputs stored in ``folder``."""
    raw = read_raw(spark, paths_in(folder, fmt), fmt, **options)
    return Inputs(
        load_transactions(raw["transactions"]), load_merchant_codes(raw["merchant_codes"]), load_fraud_labels(raw["fraud_labels"])
    )
