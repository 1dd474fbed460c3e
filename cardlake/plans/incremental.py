"""Incremental maintenance: upserts, late labels and report refresh.

Batches of raw records or label rows arrive one after another.  Each job
keeps what it needs in a :class:`~cardlake.plans.store.BucketStore` and
touches only the slices (ranges of ``id``) that a batch falls in:

* :func:`upsert_clean` merges a batch into the stored clean table with the
  keep-latest rule, so the table always equals cleaning everything seen
  so far, whatever the batch boundaries.
* :func:`apply_labels` adds label rows to a stored enriched table and
  rebuilds the rows of the buckets those ids fall in.
* :func:`refresh_reports` keeps a small aggregate state -- counts and exact
  decimal sums per (hour, business type, fraud status, sign) -- and updates
  it with the difference each batch makes to the enriched rows, so the
  published reports, distinct business type counts included, are derived
  from the state instead of from all the rows again.

Every step commits atomically and records its batch id; a batch delivered
again after it committed is skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.parsing import start_of_hour
from cardlake.operators import reports as R
from cardlake.operators.cleaning import DEDUP_KEY, keep_latest, tasks_to_sort, typed_candidates
from cardlake.operators.enrichment import enrich_transactions, fill_unknown, join_fraud_labels
from cardlake.plans.batch_job import REPORT_NAMES
from cardlake.plans.store import BUCKET, DEFAULT_BUCKETS, BucketStore, Snapshot, cluster_buckets
from cardlake.sources.sinks import read_committed, replace_table, saved, temporary_tables

CLEAN = "clean"
BASE = "unlabelled"
LABELS = "labels"
ENRICHED = "enriched"
STATE = "report_state"
COUNTERS = "counters"
SIGN = "__sign"


def _with_bucket(df: DataFrame, store: BucketStore) -> DataFrame:
    return df.withColumn(BUCKET, store.bucket_of())


def _read_or_empty(spark: SparkSession, store: BucketStore, snap: Snapshot, name: str, like: DataFrame,
                   only: set[int] | None = None) -> DataFrame:
    if snap.has_table(name):
        return store.read(spark, snap, name, only)
    return spark.createDataFrame([], like.schema)


# --- Upserting the clean table --------------------------------------------

class CleanChange:
    """A batch merged into the clean table's touched buckets, written but not yet committed."""

    def __init__(self, affected: set[int], written: dict[int, str], before: DataFrame, after: DataFrame):
        self.schema, self.affected, self.written = before.schema, affected, written
        self.before, self.after = before, after

    def difference(self) -> DataFrame:
        """Key and date of the clean rows that the batch added (``SIGN`` 1) and took away (``SIGN`` -1).

        A row replaced by a copy with the same date is in neither.
        """
        columns = [*DEDUP_KEY, "date"]
        signed = [rows.select(*columns, F.lit(sign).alias(SIGN)) for rows, sign in ((self.after, 1), (self.before, -1))]
        return signed[0].unionAll(signed[1]).groupBy(*columns).agg(F.sum(SIGN).cast("int").alias(SIGN)).where(F.col(SIGN) != 0)

    def buckets(self) -> dict:
        return {CLEAN: (self.schema, self.affected, self.written)}


def _merge_latest(rows: DataFrame) -> DataFrame:
    """Keep-latest over stored rows and a batch's candidates, one shuffle by bucket.

    Range partitioning by bucket and key clusters every (id, mcc, amount)
    group, so the ranking window needs no exchange of its own, while a
    large bucket is still cut across tasks.
    """
    dealt = cluster_buckets(rows, "id", "mcc", "amount", tasks=tasks_to_sort(rows))
    return keep_latest(dealt, keys=(BUCKET, "id", "mcc", "amount"))


def prepare_clean_merge(spark: SparkSession, store: BucketStore, snap: Snapshot, loaded_batch: DataFrame,
                        pattern: str | None = None) -> CleanChange:
    """Clean a batch and write the new contents of the clean buckets it touches.

    Within each touched bucket the stored rows and the batch's typed records
    are deduplicated together with the keep-latest rule, so whole records are
    moved and sorted once.  ``before`` and
    ``after`` read the touched buckets' old and new files, so the change a
    batch makes can be computed without recomputing anything.
    """
    with temporary_tables(spark):
        candidates = saved(typed_candidates(loaded_batch, pattern), "clean-batch")
        store.fix_layout(candidates)
        affected = store.affected(candidates)
        before = _read_or_empty(spark, store, snap, CLEAN, candidates, affected)
        merged = _merge_latest(_with_bucket(before, store).unionByName(_with_bucket(candidates, store)))
        written = store.write_buckets(merged, CLEAN)
    after = store.read(spark, Snapshot(width=store.width, tables={CLEAN: {"schema": before.schema.json(), "buckets": {
        str(k): v for k, v in written.items()}}}), CLEAN)
    return CleanChange(affected, written, before, after)


def upsert_clean(spark: SparkSession, store: BucketStore, loaded_batch: DataFrame, batch_id: str,
                 pattern: str | None = None) -> Snapshot:
    """Merge one batch of loaded raw records into the stored clean table.

    A new key is inserted; a stored key is replaced when the batch holds a
    winning copy under the keep-latest rule.  Applying a batch twice
    changes nothing.
    """
    snap = store.latest(spark)
    if store.has_batch(spark, batch_id):
        return snap
    change = prepare_clean_merge(spark, store, snap, loaded_batch, pattern)
    return store.commit(spark, snap, batch_id, buckets=change.buckets())


def upsert_batches(spark: SparkSession, root: str, batches: Mapping[str, DataFrame], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert each batch, named by its id, in turn and return the stored clean table after the last."""
    store = BucketStore(root, buckets)
    for batch_id, batch in batches.items():
        upsert_clean(spark, store, batch, batch_id)
    return store.read(spark, store.latest(spark), CLEAN)


# --- Late fraud labels ------------------------------------------------------

def start_enriched(spark: SparkSession, store: BucketStore, unlabelled: DataFrame) -> Snapshot:
    """Store an enriched table built without labels as the starting point.

    Its files also serve as the unlabelled rows that later labels are joined
    to: those are read from them without the status column.
    """
    snap = store.latest(spark)
    if snap.has_table(ENRICHED):
        return snap
    with temporary_tables(spark):
        unlabelled = saved(unlabelled, "unlabelled")
        store.fix_layout(unlabelled)
        written = store.write_buckets(cluster_buckets(_with_bucket(unlabelled, store), "id", "mcc", "amount"), ENRICHED)
    return store.commit(spark, snap, "start", buckets={
        BASE: (unlabelled.drop("Fraud_Status").schema, set(written), written),
        ENRICHED: (unlabelled.schema, set(written), written),
    })


def apply_labels(spark: SparkSession, store: BucketStore, label_batch: DataFrame, batch_id: str) -> Snapshot:
    """Add a batch of loaded label rows and rebuild the enriched rows of their buckets.

    Labels accumulate: an id labelled in two batches gets two rows, labels
    for unknown ids change nothing, and unlabelled rows stay ``Unknown``.
    """
    snap = store.latest(spark)
    if store.has_batch(spark, batch_id):
        return snap
    labels = label_batch.select("id", "Fraud_Status").where(F.col("id").isNotNull()).persist()
    try:
        affected = store.affected(labels)
        old_labels = _read_or_empty(spark, store, snap, LABELS, labels, affected)
        label_written = store.write_buckets(cluster_buckets(_with_bucket(old_labels.unionByName(labels), store), "id", "Fraud_Status"), LABELS)
    finally:
        labels.unpersist()
    staged = Snapshot(snap.version, snap.width, dict(snap.tables))
    staged.tables[LABELS] = {"schema": old_labels.schema.json(), "buckets": {str(k): v for k, v in label_written.items()}}
    all_labels = store.read(spark, staged, LABELS, affected)
    base = store.read(spark, snap, BASE, affected)
    rebuilt = fill_unknown(join_fraud_labels(base, all_labels), ("Fraud_Status",))
    enriched_schema = store.read(spark, snap, ENRICHED, set()).schema
    written = store.write_buckets(cluster_buckets(_with_bucket(rebuilt.select(*enriched_schema.names), store), "id", "mcc", "amount"), ENRICHED)
    return store.commit(spark, snap, batch_id, buckets={
        LABELS: (old_labels.schema, affected, label_written),
        ENRICHED: (enriched_schema, affected, written),
    })


def apply_label_batches(spark: SparkSession, root: str, unlabelled: DataFrame, label_batches: Mapping[str, DataFrame],
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Start from ``unlabelled``, apply each label batch, return the enriched table."""
    store = BucketStore(root, buckets)
    start_enriched(spark, store, unlabelled)
    for batch_id, batch in label_batches.items():
        apply_labels(spark, store, batch, batch_id)
    return store.read(spark, store.latest(spark), ENRICHED)


# --- Report state -----------------------------------------------------------

def _zero():
    return F.lit(0).cast("bigint")


def state_delta(enriched_rows: DataFrame) -> DataFrame:
    """Enriched rows reduced to the aggregate state's grain, each counted with its ``SIGN``."""
    return enriched_rows.groupBy(
        start_of_hour("date").alias("hour_start"),
        "Business_Type",
        "Fraud_Status",
        (F.col("amount") < 0).alias("is_debit"),
    ).agg(
        F.sum(SIGN).alias("n"),
        F.sum(F.col("amount") * F.col(SIGN)).cast("decimal(38,6)").alias("amount_sum"),
        F.sum(F.abs("amount") * F.col(SIGN)).cast("decimal(38,6)").alias("abs_sum"),
    )


def merge_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta to the state, dropping cells whose count falls to zero."""
    keys = ["hour_start", "Business_Type", "Fraud_Status", "is_debit"]
    return (
        state.unionByName(delta)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.sum("amount_sum").cast("decimal(38,6)").alias("amount_sum"),
             F.sum("abs_sum").cast("decimal(38,6)").alias("abs_sum"))
        .where(F.col("n") != 0)
    )


def _status_n(status: str):
    return F.sum(F.when(F.col("Fraud_Status") == status, F.col("n")).otherwise(_zero()))


def reports_from_state(state: DataFrame, counters: DataFrame) -> dict[str, DataFrame]:
    """The seven published tables, derived from the aggregate state alone."""
    dated = state.where(F.col("hour_start").isNotNull())
    per_type = state.groupBy("Business_Type").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("is_debit"), F.col("n")).otherwise(_zero())).alias("n_debit"),
        _status_n(R.FRAUD).alias("n_fraud"),
        _status_n(R.LEGITIMATE).alias("n_legit"),
        _status_n(R.UNKNOWN).alias("n_unknown"),
    )
    merging = per_type.agg(*R._summary_columns(True, True))
    avg_by_date = (
        dated.groupBy(F.to_date("hour_start").alias("date"))
        .agg(F.sum("amount_sum").alias("total"), F.sum("n").alias("n"))
        .select("date", (F.col("total").cast("double") / F.col("n")).alias("avg_amount"))
        .orderBy("date")
    )
    by_hour = (
        dated.groupBy(F.hour("hour_start").alias("hour"))
        .agg(F.sum("n").alias("total_transactions"), _status_n(R.FRAUD).alias("fraud_transactions"))
        .withColumn("fraud_rate", R._rate("fraud_transactions", "total_transactions"))
        .orderBy("hour")
    )
    counts = state.agg(*[F.coalesce(_status_n(s), _zero()).alias(f"n{i}") for i, s in enumerate(R.STATUS_ORDER)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(R.STATUS_LABELS[s]).alias("Fraud_Status"), F.col(f"n{i}").alias("count"))
        for i, s in enumerate(R.STATUS_ORDER)
    ])
    status_report = (
        counts.select(F.inline(rows), (F.col("n0") + F.col("n1") + F.col("n2")).alias("all_counts"))
        .select("position", "Fraud_Status", "count", R._rate("count", "all_counts").alias("percentage"))
        .orderBy("position").drop("position")
    )
    crosstab = (
        state.where(F.col("Fraud_Status").isin(*R.STATUS_ORDER))
        .groupBy("Fraud_Status")
        .agg(F.sum(F.when(F.col("is_debit"), F.col("n")).otherwise(_zero())).alias("Debit"),
             F.sum(F.when(~F.col("is_debit"), F.col("n")).otherwise(_zero())).alias("Credit"))
        .orderBy(R._status_position())
    )
    whole = F.col("Debit") + F.col("Credit")
    debit_credit = crosstab.select(
        "Fraud_Status", F.col("Debit").alias("Debit_Count"), R._rate(F.col("Debit"), whole).alias("Debit_Percentage"),
        F.col("Credit").alias("Credit_Count"), R._rate(F.col("Credit"), whole).alias("Credit_Percentage"),
    )
    top = R._top(
        state.where(F.col("Fraud_Status") == R.FRAUD).groupBy("Business_Type")
        .agg(F.sum("abs_sum").cast("double").alias("total_fraud_amount")),
        "total_fraud_amount", "Business_Type", 5,
    )
    cleaning = counters.select(F.col("raw_rows").alias("rows_before"), F.col("clean_rows").alias("rows_after"))
    return {
        "cleaning_summary": cleaning,
        "merging_summary": merging,
        "avg_amount_by_date": avg_by_date,
        "fraud_rate_by_hour": by_hour,
        "fraud_status_report": status_report,
        "debit_credit_by_fraud_status": debit_credit,
        "top_business_types_by_fraud_amount": top,
    }


_STATE_SCHEMA = ("hour_start timestamp_ntz, Business_Type string, Fraud_Status string, is_debit boolean, "
                 "n bigint, amount_sum decimal(38,6), abs_sum decimal(38,6)")
_COUNTER_SCHEMA = "raw_rows bigint, clean_rows bigint"


def refresh_batch(spark: SparkSession, store: BucketStore, loaded_batch: DataFrame, merchants: DataFrame,
                  labels: DataFrame, batch_id: str, pattern: str | None = None) -> Snapshot:
    """Merge a batch into the clean table and update the report state in the same commit.

    The state changes by the enriched rows of the clean rows the batch
    added, minus those of the clean rows it superseded.
    """
    snap = store.latest(spark)
    if store.has_batch(spark, batch_id):
        return snap
    raw_rows = loaded_batch.count()
    change = prepare_clean_merge(spark, store, snap, loaded_batch, pattern)
    delta = state_delta(enrich_transactions(change.difference(), merchants, store.within(labels, change.affected)))
    state = store.read(spark, snap, STATE) if snap.has_table(STATE) else spark.createDataFrame([], _STATE_SCHEMA)
    new_state = merge_state(state, delta)
    state_path = store.write_plain(new_state, STATE)
    counters = (store.read(spark, snap, COUNTERS) if snap.has_table(COUNTERS)
                else spark.createDataFrame([(0, 0)], _COUNTER_SCHEMA))
    grown = change.after.count() - change.before.count()
    new_counters = counters.select(
        (F.col("raw_rows") + F.lit(raw_rows)).alias("raw_rows"),
        (F.col("clean_rows") + F.lit(grown)).alias("clean_rows"),
    )
    counters_path = store.write_plain(new_counters, COUNTERS)
    return store.commit(
        spark, snap, batch_id, buckets=change.buckets(),
        plain={STATE: (new_state.schema, state_path), COUNTERS: (new_counters.schema, counters_path)},
    )


def publish_reports(spark: SparkSession, store: BucketStore, out_folder: str) -> DataFrame:
    """Write the seven tables from the current state; one row per table with its row count."""
    snap = store.latest(spark)
    tables = reports_from_state(store.read(spark, snap, STATE), store.read(spark, snap, COUNTERS))
    for name in REPORT_NAMES:
        replace_table(tables[name], f"{out_folder}/{name}")
    counts = [
        read_committed(spark, f"{out_folder}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name in REPORT_NAMES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def refresh_reports(spark: SparkSession, root: str, out_folder: str, batches: Mapping[str, DataFrame],
                    merchants: DataFrame, labels: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Apply each transaction batch and republish the seven reports after each one."""
    store = BucketStore(root, buckets)
    result = None
    for batch_id, batch in batches.items():
        refresh_batch(spark, store, batch, merchants, labels, batch_id)
        result = publish_reports(spark, store, out_folder)
    return result
