"""Reports over the enriched transaction table.

Every report is one aggregation over the enriched rows (called E below),
with partial aggregation before the shuffle, so a hot key -- a marketplace
holding a tenth of all rows, one busy date -- is summed on the map side and
never lands whole in one task.  Group keys are small (dates, hours,
business types), so final results are tiny.

Status buckets compare ``Fraud_Status`` exactly and case-sensitively with
``Yes``, ``No`` and ``Unknown``; any other text (``yes``, ``Pending``) counts
in totals and denominators only.  Rates are ``part / whole * 100`` in
double precision.  Sums of amounts are exact decimals, cast to double only
where a report is published as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.parsing import month_of, payment_type

FRAUD, LEGITIMATE, UNKNOWN = "Yes", "No", "Unknown"
STATUS_ORDER = (FRAUD, LEGITIMATE, UNKNOWN)
# Display label of each standard fraud status.
STATUS_LABELS = {"Yes": "Fraud", "No": "Legitimate", "Unknown": "Unknown"}
PAYMENT_TYPES = ("Debit", "Credit")
# Lower bounds, in dollars, of the bands of a card's absolute amount within one hour.
HOUR_AMOUNT_BANDS = (0, 10, 50, 100, 200, 500, 1000)


def _status_is(value: str) -> Column:
    return F.col("Fraud_Status") == F.lit(value)


def _count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _rate(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``; null instead of a division by zero."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.when(whole != 0, part / whole * F.lit(100.0))


def _mean(total: Column, n: Column) -> Column:
    return F.when(n != 0, total.cast("double") / n)


def _abs_sum(cond: Column | None = None) -> Column:
    value = F.abs(F.col("amount"))
    if cond is not None:
        value = F.when(cond, value)
    return F.sum(value)


def _dated(df: DataFrame) -> DataFrame:
    """Rows with a timestamp; undated rows are left out of time-based reports."""
    return df.where(F.col("date").isNotNull())


def _status_position() -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("Fraud_Status"))


# --- Summaries -------------------------------------------------------------

TRANSACTION_COUNT_COLUMNS = (
    "total_transactions",
    "debit_transactions",
    "credit_transactions",
    "fraudulent_transactions",
    "legitimate_transactions",
    "unknown_transactions",
)
BUSINESS_TYPE_COUNT_COLUMNS = (
    "business_types",
    "fraudulent_business_types",
    "legitimate_business_types",
    "unknown_business_types",
)


def _per_business_type(enriched: DataFrame) -> DataFrame:
    """Counts per business type: the first level of the summary aggregation."""
    return enriched.groupBy("Business_Type").agg(
        F.count(F.lit(1)).alias("n"),
        _count_where(F.col("amount") < 0).alias("n_debit"),
        _count_where(_status_is(FRAUD)).alias("n_fraud"),
        _count_where(_status_is(LEGITIMATE)).alias("n_legit"),
        _count_where(_status_is(UNKNOWN)).alias("n_unknown"),
    )


def _summary_columns(include_counts: bool, include_types: bool) -> list[Column]:
    zero = F.lit(0).cast("bigint")
    cols = []
    if include_counts:
        total = F.coalesce(F.sum("n"), zero)
        debit = F.coalesce(F.sum("n_debit"), zero)
        cols += [
            total.alias("total_transactions"),
            debit.alias("debit_transactions"),
            (total - debit).alias("credit_transactions"),
            F.coalesce(F.sum("n_fraud"), zero).alias("fraudulent_transactions"),
            F.coalesce(F.sum("n_legit"), zero).alias("legitimate_transactions"),
            F.coalesce(F.sum("n_unknown"), zero).alias("unknown_transactions"),
        ]
    if include_types:
        cols += [
            F.count(F.col("Business_Type")).alias("business_types"),
            F.count_if(F.col("n_fraud") > 0).alias("fraudulent_business_types"),
            F.count_if(F.col("n_legit") > 0).alias("legitimate_business_types"),
            F.count_if(F.col("n_unknown") > 0).alias("unknown_business_types"),
        ]
    return cols


def transaction_counts(enriched: DataFrame) -> DataFrame:
    """Rows of E in total, by sign and in the three standard status buckets."""
    zero = F.lit(0).cast("bigint")
    total = F.count(F.lit(1))
    debit = _count_where(F.col("amount") < 0)
    return enriched.agg(
        total.alias("total_transactions"),
        debit.alias("debit_transactions"),
        (total - debit).alias("credit_transactions"),
        F.coalesce(_count_where(_status_is(FRAUD)), zero).alias("fraudulent_transactions"),
        F.coalesce(_count_where(_status_is(LEGITIMATE)), zero).alias("legitimate_transactions"),
        F.coalesce(_count_where(_status_is(UNKNOWN)), zero).alias("unknown_transactions"),
    )


def business_type_counts(enriched: DataFrame) -> DataFrame:
    """Distinct business types overall and per standard status.

    Two aggregation levels instead of several distinct counts: first one
    row per business type (partially aggregated before the shuffle), then a
    global count over those few rows.  Texts compare exactly.
    """
    return _per_business_type(enriched).agg(*_summary_columns(False, True))


def merging_summary(enriched: DataFrame) -> DataFrame:
    """The ten counts describing E, computed in one pass."""
    return _per_business_type(enriched).agg(*_summary_columns(True, True))


# --- Published reports -----------------------------------------------------

def avg_amount_by_date(enriched: DataFrame) -> DataFrame:
    """Mean signed amount per calendar date, ordered by date."""
    return (
        _dated(enriched)
        .groupBy(F.to_date("date").alias("date"))
        .agg(_mean(F.sum("amount"), F.count(F.lit(1))).alias("avg_amount"))
        .orderBy("date")
    )


def fraud_rate_by_hour(enriched: DataFrame) -> DataFrame:
    """Per hour of day over all dates: rows, ``Yes`` rows and their percentage."""
    return (
        _dated(enriched)
        .groupBy(F.hour("date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_transactions"), _count_where(_status_is(FRAUD)).alias("fraud_transactions"))
        .withColumn("fraud_rate", _rate("fraud_transactions", "total_transactions"))
        .orderBy("hour")
    )


def fraud_status_distribution(enriched: DataFrame) -> DataFrame:
    """Always three rows -- Yes, No, Unknown -- with count, share and label.

    Odd statuses are in neither the counts nor the denominator; the share
    is null when all three counts are zero.
    """
    counts = enriched.agg(*[_count_where(_status_is(s)).alias(f"n{i}") for i, s in enumerate(STATUS_ORDER)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(s).alias("Fraud_Status"), F.col(f"n{i}").alias("count"),
                 F.lit(STATUS_LABELS[s]).alias("label"))
        for i, s in enumerate(STATUS_ORDER)
    ])
    total = F.col("n0") + F.col("n1") + F.col("n2")
    return (
        counts.select(F.inline(rows), total.alias("all_counts"))
        .select("position", "Fraud_Status", "count", _rate("count", "all_counts").alias("percentage"), "label")
        .orderBy("position")
        .drop("position")
    )


def fraud_status_report(enriched: DataFrame) -> DataFrame:
    """The status distribution in published form: label, count, percentage."""
    return fraud_status_distribution(enriched).select(
        F.col("label").alias("Fraud_Status"), "count", "percentage"
    )


def debit_credit_counts(enriched: DataFrame) -> DataFrame:
    """Status by payment type cross-tab; only standard statuses that occur."""
    return (
        enriched.where(F.col("Fraud_Status").isin(*STATUS_ORDER))
        .groupBy("Fraud_Status")
        .agg(_count_where(F.col("amount") < 0).alias("Debit"), _count_where(F.col("amount") >= 0).alias("Credit"))
        .orderBy(_status_position())
    )


def debit_credit_by_fraud_status(enriched: DataFrame) -> DataFrame:
    """The cross-tab's counts beside their percentages within each status."""
    whole = F.col("Debit") + F.col("Credit")
    return debit_credit_counts(enriched).select(
        "Fraud_Status",
        F.col("Debit").alias("Debit_Count"),
        _rate(F.col("Debit"), whole).alias("Debit_Percentage"),
        F.col("Credit").alias("Credit_Count"),
        _rate(F.col("Credit"), whole).alias("Credit_Percentage"),
    )


def _top(df: DataFrame, value: str, name: str, n: int) -> DataFrame:
    """The ``n`` largest ``value`` rows, ties broken by ``name`` in code-point order."""
    return df.orderBy(F.col(value).desc(), F.col(name).asc()).limit(n)


def top_business_types_by_fraud_amount(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` business types with the largest absolute fraudulent amount."""
    totals = (
        enriched.where(_status_is(FRAUD))
        .groupBy("Business_Type")
        .agg(_abs_sum().cast("double").alias("total_fraud_amount"))
    )
    return _top(totals, "total_fraud_amount", "Business_Type", n)


# --- Further breakdowns ----------------------------------------------------

def _fraud_rate_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_transactions"), _count_where(_status_is(FRAUD)).alias("fraud_transactions"))
        .withColumn("fraud_rate", _rate("fraud_transactions", "total_transactions"))
    )


def fraud_rate_by_date(enriched: DataFrame) -> DataFrame:
    """Per calendar date: rows, ``Yes`` rows and fraud percentage."""
    return _fraud_rate_by(_dated(enriched), F.to_date("date").alias("date")).orderBy("date")


def fraud_rate_by_business_type(enriched: DataFrame) -> DataFrame:
    """Per business type: rows, ``Yes`` rows and fraud percentage."""
    return _fraud_rate_by(enriched, "Business_Type").orderBy("Business_Type")


def fraud_rate_by_category(enriched: DataFrame) -> DataFrame:
    """Per merchant category: rows, ``Yes`` rows, percentage and fraudulent amount."""
    return (
        enriched.groupBy("Category")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            _count_where(_status_is(FRAUD)).alias("fraud_transactions"),
            F.coalesce(_abs_sum(_status_is(FRAUD)), F.lit(0)).cast("double").alias("fraud_amount"),
        )
        .select("Category", "total_transactions", "fraud_transactions",
                _rate("fraud_transactions", "total_transactions").alias("fraud_rate"), "fraud_amount")
        .orderBy("Category")
    )


def fraud_cube(enriched: DataFrame) -> DataFrame:
    """Fraud by merchant state, payment channel and category, with every subtotal, from one pass.

    In a subtotal the columns added up over are null and flagged as such; a
    null state without its flag is the group of rows that have none.
    """
    flags = {"all_states": "merchant_state", "all_channels": "use_chip", "all_categories": "Category"}
    return (
        enriched.cube(*flags.values())
        .agg(
            *((F.grouping(c) == 1).alias(flag) for flag, c in flags.items()),
            F.count(F.lit(1)).alias("total_transactions"),
            _count_where(_status_is(FRAUD)).alias("fraud_transactions"),
            F.coalesce(_abs_sum(_status_is(FRAUD)), F.lit(0)).cast("double").alias("fraud_amount"),
        )
        .select(*flags.values(), *flags, "total_transactions", "fraud_transactions",
                _rate("fraud_transactions", "total_transactions").alias("fraud_rate"), "fraud_amount")
    )


def fraud_rate_by_payment_channel(enriched: DataFrame) -> DataFrame:
    """Per payment channel (chip, swipe, online): rows, ``Yes`` rows, percentage and fraudulent amount."""
    return (
        enriched.groupBy("use_chip")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            _count_where(_status_is(FRAUD)).alias("fraud_transactions"),
            F.coalesce(_abs_sum(_status_is(FRAUD)), F.lit(0)).cast("double").alias("fraud_amount"),
        )
        .select("use_chip", "total_transactions", "fraud_transactions",
                _rate("fraud_transactions", "total_transactions").alias("fraud_rate"), "fraud_amount")
        .orderBy("use_chip")
    )


def fraud_rate_by_merchant_state(enriched: DataFrame) -> DataFrame:
    """Per merchant state: rows, ``Yes`` rows and fraud percentage.

    Transactions without a merchant state (online purchases) form their own
    group with a null state, listed first.
    """
    return _fraud_rate_by(enriched, "merchant_state").orderBy(F.col("merchant_state").asc_nulls_first())


def fraud_rate_by_card_velocity(enriched_velocity: DataFrame) -> DataFrame:
    """Per one-hour card count: rows, ``Yes`` rows and fraud percentage.

    Input rows are enriched transactions carrying ``txn_count_1h`` (see
    ``cardlake.operators.velocity``); undated ones form a null group, listed
    first.  Shows whether bursts of activity on a card go with fraud.
    """
    return _fraud_rate_by(enriched_velocity, "txn_count_1h").orderBy(F.col("txn_count_1h").asc_nulls_first())


def fraud_rate_by_card_amount_velocity(enriched_velocity: DataFrame, bands: tuple[int, ...] = HOUR_AMOUNT_BANDS) -> DataFrame:
    """Per band of the card's amount within one hour: rows, ``Yes`` rows and fraud percentage.

    Input rows are enriched transactions carrying ``amount_1h`` (see
    ``cardlake.operators.velocity``).  ``bands`` are ascending lower bounds;
    each band ends before the next one starts.  Undated rows form a null
    group, listed first.
    """
    lower = F.array_max(F.filter(F.array(*map(F.lit, bands)), lambda b: b <= F.col("amount_1h")))
    banded = enriched_velocity.withColumn("hour_amount_from", lower)
    return _fraud_rate_by(banded, "hour_amount_from").orderBy(F.col("hour_amount_from").asc_nulls_first())


def repeat_fraud_cards(enriched: DataFrame) -> DataFrame:
    """Cards with more than one ``Yes`` row: count, first and last fraud date, absolute fraudulent amount.

    Ordered by the number of fraudulent rows, most first, then by card.
    """
    return (
        enriched.where(_status_is(FRAUD))
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("fraud_transactions"),
            F.min("date").alias("first_fraud_date"),
            F.max("date").alias("last_fraud_date"),
            _abs_sum().cast("double").alias("fraud_amount"),
        )
        .where(F.col("fraud_transactions") > 1)
        .orderBy(F.col("fraud_transactions").desc(), "card_id")
    )


def fraud_amount_by_date(enriched: DataFrame) -> DataFrame:
    """Per calendar date with fraud: count and absolute amount of ``Yes`` rows."""
    return (
        _dated(enriched).where(_status_is(FRAUD))
        .groupBy(F.to_date("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("fraud_transactions"), _abs_sum().cast("double").alias("total_fraud_amount"))
        .orderBy("date")
    )


def avg_amount_by_date_and_payment_type(enriched: DataFrame) -> DataFrame:
    """Per calendar date and payment type: rows and mean signed amount."""
    return (
        _dated(enriched)
        .groupBy(F.to_date("date").alias("date"), payment_type().alias("payment_type"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total"))
        .select("date", "payment_type", "transactions", _mean(F.col("total"), F.col("transactions")).alias("avg_amount"))
        .orderBy("date", "payment_type")
    )


def fraud_rate_by_hour_and_payment_type(enriched: DataFrame) -> DataFrame:
    """Per hour of day and payment type: rows, ``Yes`` rows and percentage."""
    return _fraud_rate_by(
        _dated(enriched), F.hour("date").alias("hour"), payment_type().alias("payment_type")
    ).orderBy("hour", "payment_type")


def fraud_rate_by_weekday_and_hour(enriched: DataFrame) -> DataFrame:
    """Fraud percentage per (weekday 1=Monday..7=Sunday, hour) cell."""
    weekday = (F.weekday("date") + 1).alias("weekday")
    return _fraud_rate_by(_dated(enriched), weekday, F.hour("date").alias("hour")).orderBy("weekday", "hour")


def debit_credit_by_business_type(enriched: DataFrame) -> DataFrame:
    """Per business type: debit and credit counts and their shares."""
    counts = enriched.groupBy("Business_Type").agg(
        _count_where(F.col("amount") < 0).alias("Debit_Count"),
        _count_where(F.col("amount") >= 0).alias("Credit_Count"),
    )
    whole = F.col("Debit_Count") + F.col("Credit_Count")
    return counts.select(
        "Business_Type",
        "Debit_Count",
        _rate(F.col("Debit_Count"), whole).alias("Debit_Percentage"),
        "Credit_Count",
        _rate(F.col("Credit_Count"), whole).alias("Credit_Percentage"),
    ).orderBy("Business_Type")


def monthly_fraud_summary(enriched: DataFrame) -> DataFrame:
    """Per month (``YYYY-MM``): volume, signed total, fraud count, rate and amount."""
    return (
        _dated(enriched)
        .groupBy(month_of("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast("decimal(38,6)").alias("total_amount"),
            _count_where(_status_is(FRAUD)).alias("fraud_transactions"),
            F.coalesce(_abs_sum(_status_is(FRAUD)), F.lit(0)).cast("double").alias("fraud_amount"),
        )
        .select("month", "transactions", "total_amount", "fraud_transactions",
                _rate("fraud_transactions", "transactions").alias("fraud_rate"), "fraud_amount")
        .orderBy("month")
    )


def top_business_types_by_fraud_count(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` business types with the most ``Yes`` rows."""
    counts = enriched.where(_status_is(FRAUD)).groupBy("Business_Type").agg(
        F.count(F.lit(1)).alias("fraud_transactions")
    )
    return _top(counts, "fraud_transactions", "Business_Type", n)


def top_categories_by_fraud_amount(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` categories with the largest absolute fraudulent amount."""
    totals = enriched.where(_status_is(FRAUD)).groupBy("Category").agg(
        _abs_sum().cast("double").alias("total_fraud_amount")
    )
    return _top(totals, "total_fraud_amount", "Category", n)


def top_business_types_by_fraud_amount_by_month(enriched: DataFrame, n: int = 5) -> DataFrame:
    """For each month, the ``n`` business types with the largest fraudulent amount.

    The ranking window runs over the monthly totals, one small partition
    per month, after the rows have been aggregated.
    """
    totals = (
        _dated(enriched).where(_status_is(FRAUD))
        .groupBy(month_of("date").alias("month"), "Business_Type")
        .agg(_abs_sum().cast("double").alias("total_fraud_amount"))
    )
    w = Window.partitionBy("month").orderBy(F.col("total_fraud_amount").desc(), F.col("Business_Type").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("month", "rank", "Business_Type", "total_fraud_amount")
        .orderBy("month", "rank")
    )


def status_by_business_type(enriched: DataFrame) -> DataFrame:
    """Per business type: fraudulent, legitimate, unknown and odd-status rows."""
    return (
        _per_business_type(enriched)
        .select(
            "Business_Type",
            F.col("n_fraud").alias("fraud"),
            F.col("n_legit").alias("legitimate"),
            F.col("n_unknown").alias("unknown"),
            (F.col("n") - F.col("n_fraud") - F.col("n_legit") - F.col("n_unknown")).alias("other"),
        )
        .orderBy("Business_Type")
    )


def avg_amount_by_hour(enriched: DataFrame) -> DataFrame:
    """Per hour of day: rows and mean signed amount."""
    return (
        _dated(enriched)
        .groupBy(F.hour("date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total"))
        .select("hour", "transactions", _mean(F.col("total"), F.col("transactions")).alias("avg_amount"))
        .orderBy("hour")
    )


def business_type_amount_stats(enriched: DataFrame) -> DataFrame:
    """Per business type: count, signed total, mean, smallest and largest amount."""
    return (
        enriched.groupBy("Business_Type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .select(
            "Business_Type",
            "transactions",
            F.col("total").cast("decimal(38,6)").alias("total_amount"),
            _mean(F.col("total"), F.col("transactions")).alias("avg_amount"),
            "min_amount",
            "max_amount",
        )
        .orderBy("Business_Type")
    )


def odd_fraud_statuses(enriched: DataFrame) -> DataFrame:
    """Status texts other than Yes, No and Unknown that reach E, with row counts."""
    return (
        enriched.where(~F.col("Fraud_Status").isin(*STATUS_ORDER))
        .groupBy("Fraud_Status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), "Fraud_Status")
    )
